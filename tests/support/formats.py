"""Minimal image encoders and decoders, independent of the codecs under test."""

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
GRAY = 0
RGB = 2
PALETTE = 3
GRAY_ALPHA = 4
RGBA = 6
SAMPLES_PER_PIXEL = {GRAY: 1, RGB: 3, PALETTE: 1, GRAY_ALPHA: 2, RGBA: 4}


def png_chunk(name: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + name
        + data
        + struct.pack(">I", zlib.crc32(name + data))
    )


def png_header(width: int, height: int, mode: int = RGB, depth: int = 8) -> bytes:
    return PNG_SIGNATURE + png_chunk(
        b"IHDR", struct.pack(">IIBBxxx", width, height, depth, mode)
    )


def write_png(samples: np.ndarray, mode: int = RGB, extra_chunks: bytes = b"") -> bytes:
    height, width = samples.shape[:2]
    compressed = zlib.compress(b"".join(b"\0" + row.tobytes() for row in samples))
    header = png_header(width, height, mode, 8 * samples.itemsize)
    return (
        header + extra_chunks + png_chunk(b"IDAT", compressed) + png_chunk(b"IEND", b"")
    )


def write_bmp(image: np.ndarray) -> bytes:
    height, width, _ = image.shape
    scanlines = b"".join(
        row.tobytes() + bytes(width % 4) for row in image[::-1, :, ::-1]
    )
    header = struct.pack(
        "<I4xIIiiHH24x", 54 + len(scanlines), 54, 40, width, height, 1, 24
    )
    return b"BM" + header + scanlines


def write_tiff(image: np.ndarray) -> bytes:
    height, width, _ = image.shape
    # Tags: width, height, bit depth, no compression, RGB, strip offset, channels, strip byte count.
    tags = {
        256: width,
        257: height,
        258: 8,
        259: 1,
        262: 2,
        273: 110,
        277: 3,
        279: image.size,
    }
    fields = b"".join(
        struct.pack("<HHII", tag, 3, 1, value) for tag, value in tags.items()
    )
    return (
        b"II*\0"
        + struct.pack("<IH", 8, len(tags))
        + fields
        + bytes(4)
        + image.tobytes()
    )


def read_image(content: bytes | None) -> np.ndarray | None:
    """Decode a complete 8-bit PNG or 24-bit BMP to RGB pixels. Return None for any other input."""
    if (
        content
        and content.startswith(PNG_SIGNATURE)
        and content.endswith(png_chunk(b"IEND", b""))
    ):
        return _read_png(content)
    if content and content.startswith(b"BM" + struct.pack("<I", len(content))):
        width, height = struct.unpack_from("<ii", content, 18)
        scanlines = np.frombuffer(content, np.uint8, offset=54).reshape(height, -1)
        return scanlines[::-1, : 3 * width].reshape(height, width, 3)[..., ::-1]
    return None


def is_complete_jpeg(content: bytes) -> bool:
    return content.startswith(b"\xff\xd8") and content.endswith(b"\xff\xd9")


def jpeg_size(content: bytes) -> tuple[int, int]:
    """Return (width, height) from a baseline JPEG frame header, or (0, 0) if there is none."""
    offset = 2
    while content.startswith(b"\xff\xd8") and offset + 9 <= len(content):
        if content[offset + 1] == 0xC0:
            return struct.unpack_from(">HH", content, offset + 5)[::-1]
        offset += 2 + struct.unpack_from(">H", content, offset + 2)[0]
    return 0, 0


def _read_png(content: bytes) -> np.ndarray:
    chunks, offset = {}, len(PNG_SIGNATURE)
    while offset < len(content):
        length, name = struct.unpack_from(">I4s", content, offset)
        chunks[name] = chunks.get(name, b"") + content[offset + 8 : offset + 8 + length]
        offset += 12 + length
    width, height, _, mode = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    channels = SAMPLES_PER_PIXEL[mode]
    filtered = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, -1
    )
    rows = [[0] * (width + 1) * channels]
    for filter_type, *residuals in filtered.tolist():
        row = [0] * channels
        for offset, residual in enumerate(residuals):
            left, above, upper_left = (
                row[offset],
                rows[-1][offset + channels],
                rows[-1][offset],
            )
            paeth = min(
                (left, above, upper_left),
                key=lambda x: abs(left + above - upper_left - x),
            )
            row.append(
                (residual + (0, left, above, (left + above) // 2, paeth)[filter_type])
                % 256
            )
        rows.append(row)
    samples = np.array(rows, np.uint8)[1:, channels:].reshape(height, width, channels)
    if mode == PALETTE:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[samples[..., 0]]
    return samples[..., [0, 1, 2] if channels >= 3 else [0, 0, 0]]
