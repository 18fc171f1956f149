"""Encode and parse WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# Constants defined by the WARC and gzip specifications.
MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MAX_HEADER_BYTES = 1 << 22
_GZIP_WINDOW = 31
_GZIP_LEVEL = 3
_READ_BYTES = 4096


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic record id, so a revisit can reference a record without reading it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}').urn}>"


def encode_record(fields: dict[str, object], block: bytes, compress: bool) -> bytes:
    """Encode one record, omitting fields that are None and escaping line breaks in values."""
    lines = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in (fields | {"Content-Length": len(block)}).items()
        if value is not None
    ]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE
    )
    if not compress:
        return record
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WINDOW)
    return compressor.compress(record) + compressor.flush()


def parse_header(content: bytes) -> tuple[dict[str, str], int, int] | None:
    """Return a record's fields by lowercase name and its block's bounds, or None if invalid."""
    header_end = content.find(BLANK_LINE)
    if header_end < 0 or not content.startswith(MAGIC):
        return None
    lines = re.sub(
        r"\r\n[ \t]+", " ", content[:header_end].decode(errors="replace")
    ).split("\r\n")
    pairs = (line.partition(":") for line in lines[1:])
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    length = fields.get("content-length", "")
    if "warc-type" not in fields or not re.fullmatch("[0-9]{1,15}", length):
        return None
    return (
        fields,
        header_end + len(BLANK_LINE),
        header_end + len(BLANK_LINE) + int(length),
    )


class ArchiveRange:
    """A buffered byte range of an open archive. Reads past the buffer fall back to the file."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int) -> None:
        self.file = file
        self.size = file.size()
        self.start = start
        self.stop = stop
        self.held = file.read_at(min(stop + _READ_BYTES, self.size) - start, start)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the offset of each candidate record and the offset of its successor."""
        for magic in (MAGIC, GZIP_MAGIC):
            position = self.held.find(magic)
            while 0 <= position < self.stop - self.start:
                if successor := self._successor(self.start + position):
                    yield self.start + position, successor
                position = self.held.find(magic, position + 1)

    def records(self) -> Iterator[tuple[int, dict[str, str], bytes]]:
        """Yield each record's offset, fields and block. The range must start at a valid record."""
        offset = self.start
        while offset < self.stop:
            if self._read(offset, len(GZIP_MAGIC)) == GZIP_MAGIC:
                chunks, end_offsets = zip(*self._inflate(offset))
                content = b"".join(chunks)
                successor = end_offsets[-1]
            else:
                successor = self._successor(offset)
                content = self._read(offset, successor - offset)
            fields, start, stop = parse_header(content)
            yield offset, fields, content[start:stop]
            offset = successor

    def _successor(self, offset: int) -> int | None:
        if self._read(offset, len(GZIP_MAGIC)) == GZIP_MAGIC:
            return self._member_end(offset)
        read_size = _READ_BYTES
        while (
            BLANK_LINE not in (header_bytes := self._read(offset, read_size))
            and read_size < MAX_HEADER_BYTES
        ):
            read_size *= 32
        header = parse_header(header_bytes)
        if header and self._read(offset + header[2], len(BLANK_LINE)) == BLANK_LINE:
            return offset + header[2] + len(BLANK_LINE)
        return None

    def _member_end(self, offset: int) -> int | None:
        """Return the end offset of a valid gzip member containing exactly one record, else None."""
        header_bytes, size, end = b"", 0, None
        try:
            for chunk, end in self._inflate(offset):
                if size < MAX_HEADER_BYTES and BLANK_LINE not in header_bytes:
                    header_bytes += chunk
                size += len(chunk)
        except zlib.error:
            return None
        header = parse_header(header_bytes)
        return end if header and header[2] + len(BLANK_LINE) == size else None

    def _inflate(self, offset: int) -> Iterator[tuple[bytes, int]]:
        """Yield the decompressed chunks of a gzip member, each with the file offset after it."""
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        while not decompressor.eof:
            compressed = self._read(offset, _READ_BYTES)
            if not compressed:
                raise zlib.error("The member is cut off")
            chunk = decompressor.decompress(compressed)
            offset += len(compressed) - len(decompressor.unused_data)
            yield chunk, offset

    def _read(self, offset: int, count: int) -> bytes:
        count = min(count, self.size - offset)
        buffer_offset = offset - self.start
        if count <= 0:
            return b""
        is_buffered = buffer_offset + count <= len(self.held)
        return (
            self.held[buffer_offset : buffer_offset + count]
            if is_buffered
            else self.file.read_at(count, offset)
        )
