"""Tests for image decoding and encoding. All corrupt files are synthetic."""

import struct
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelgrove.functions.codec import (
    decode_pixels,
    encode_jpeg,
    image_format,
    image_size,
    is_readable,
)
from pixelgrove.operators.extraction import HandcraftedExtractor, featurize
from tests.support import formats
from tests.support.builders import (
    ERROR_PAGE,
    pixels_to_image,
    make_files_df,
    make_noise_image,
    make_pixels_df,
)
from tests.support.compare import collect_by_path
from tests.support.formats import png_chunk, write_bmp, write_png, write_tiff

IMAGE = make_noise_image(5, 7)
GRADIENT_IMAGE = np.stack(
    [*np.mgrid[0:160:4, 30:222:3], np.full((40, 64), 220)], axis=2
).astype(np.uint8)


def apply(spark, column_fn, files: dict) -> dict:
    return collect_by_path(
        make_files_df(spark, files).withColumn("result", column_fn("content")), "result"
    )


@pytest.fixture(scope="module")
def jpeg(spark):
    encoded_df = make_pixels_df(
        spark, {"smooth": GRADIENT_IMAGE, "missing": None}
    ).withColumn("jpeg", encode_jpeg("pixels"))
    contents = collect_by_path(encoded_df, "jpeg")
    assert contents["missing"] is None
    return contents["smooth"]


def test_decodes_all_colour_modes_to_rgb_preserving_values(spark):
    gray, alpha = IMAGE[..., 0], IMAGE[..., 1]
    gray_rgb = np.stack([gray] * 3, axis=2)
    palette = make_noise_image(1, 256, seed=9)[0]
    transparent_palette = png_chunk(b"PLTE", palette.tobytes()) + png_chunk(
        b"tRNS", bytes(100)
    )
    cases = {
        "rgb": (write_png(IMAGE), IMAGE),
        "bmp": (write_bmp(IMAGE), IMAGE),
        "rgba": (write_png(np.dstack([IMAGE, alpha]), formats.RGBA), IMAGE),
        "gray": (write_png(gray, formats.GRAY), gray_rgb),
        "gray with alpha": (
            write_png(np.dstack([gray, alpha]), formats.GRAY_ALPHA),
            gray_rgb,
        ),
        "palette": (
            write_png(gray, formats.PALETTE, transparent_palette),
            palette[gray],
        ),
        "gamma": (
            write_png(
                IMAGE, extra_chunks=png_chunk(b"gAMA", (25000).to_bytes(4, "big"))
            ),
            IMAGE,
        ),
        "16 bits": (write_png((IMAGE.astype(int) * 257).astype(">u2")), IMAGE),
        "dot": (write_bmp(IMAGE[:1, :1]), IMAGE[:1, :1]),
    }
    decoded = apply(
        spark, decode_pixels, {name: content for name, (content, _) in cases.items()}
    )
    for name, (_, expected) in cases.items():
        np.testing.assert_array_equal(pixels_to_image(decoded[name]), expected, name)


def test_jpeg_round_trip_is_within_tolerance(spark, jpeg):
    assert formats.is_complete_jpeg(jpeg) and formats.jpeg_size(jpeg) == (64, 40)
    decoded = pixels_to_image(apply(spark, decode_pixels, {"photo": jpeg})["photo"])
    assert np.abs(decoded.astype(int) - GRADIENT_IMAGE).mean() < 2


def test_jpeg_pixels_match_spark_image_source(spark, jpeg, tmp_path):
    (tmp_path / "photo.jpg").write_bytes(jpeg)
    bgr_pixels = spark.read.format("image").load(str(tmp_path)).first().image.asDict()
    decoded = pixels_to_image(apply(spark, decode_pixels, {"photo": jpeg})["photo"])
    np.testing.assert_array_equal(decoded, pixels_to_image(bgr_pixels)[..., ::-1])


def test_truncated_files_are_unreadable(spark, jpeg):
    intact = {"jpeg": jpeg, "png": write_png(IMAGE), "bmp": write_bmp(IMAGE)}
    truncated = {
        f"{name} to {end}": data[:end]
        for name, data in intact.items()
        for end in range(len(data))
    }
    padded = {f"{name} padded": data + bytes(9) for name, data in intact.items()}
    readable = apply(spark, is_readable, intact | truncated | padded)
    assert {name for name, is_valid in readable.items() if is_valid} == {
        *intact,
        *padded,
    }


def test_invalid_content_is_unreadable_and_does_not_raise(spark, jpeg):
    invalid_files = {
        "null": None,
        "page": ERROR_PAGE,
        "gif": b"GIF89a\x01\0\x01\0\x80\0\0\0\0\0\0\0\0,\0\0\0\0\x01\0\x01\0\0\x02\x02D\x01\0;",
        "signature only": b"BM" + bytes(80),
        "jpeg without its middle": jpeg[:-100] + jpeg[-2:],
        "enormous canvas": formats.png_header(40_000, 15_000) + write_png(IMAGE)[33:],
        "no canvas": formats.png_header(0, 0) + write_png(IMAGE)[33:],
    }
    assert apply(spark, is_readable, invalid_files) == dict.fromkeys(
        invalid_files, False
    )
    assert apply(spark, decode_pixels, invalid_files) == dict.fromkeys(
        invalid_files, None
    )


def test_single_byte_corruption_decodes_to_pixels_or_null(spark, jpeg):
    corrupt = {
        f"{name} {offset} {value}": data[:offset] + bytes([value]) + data[offset + 1 :]
        for name, data in {
            "jpeg": jpeg,
            "png": write_png(IMAGE),
            "bmp": write_bmp(IMAGE),
        }.items()
        for offset in range(len(data))
        for value in (0, 0x7F, 0xFF)
    }
    decoded = apply(spark, decode_pixels, corrupt)
    readable = apply(spark, is_readable, corrupt)
    assert {
        name: pixels_to_image(pixels) is not None for name, pixels in decoded.items()
    } == readable


def test_image_size_requires_only_the_header(spark, jpeg):
    files = {
        "jpeg": jpeg[:-60],
        "png": write_png(IMAGE)[:40],
        "bmp": write_bmp(IMAGE)[:60],
        "half a header": write_png(IMAGE)[:20],
        "page": ERROR_PAGE,
        "empty": b"",
        "null": None,
    }
    sizes = {
        name: tuple(size.values())
        for name, size in apply(spark, image_size, files).items()
    }
    assert sizes == dict.fromkeys(files, (0, 0)) | {
        "jpeg": (64, 40),
        "png": (7, 5),
        "bmp": (7, 5),
    }


def test_image_size_handles_jpeg_truncated_after_frame_header(spark, jpeg):
    truncated = {str(end): jpeg[:end] for end in range(len(jpeg))}
    sizes = {
        end: tuple(size.values())
        for end, size in apply(spark, image_size, truncated).items()
    }
    assert sizes == {
        end: formats.jpeg_size(content) for end, content in truncated.items()
    }


def test_featurizes_large_image_but_rejects_forged_dimensions(spark, jpeg):
    large_png = write_png(np.full((11_600, 11_600), 200, np.uint8), formats.GRAY)
    size_offset = jpeg.index(b"\xff\xc0") + 5
    files = {
        "large": large_png,
        "forged png": formats.png_header(11_600, 60_000, formats.GRAY) + large_png[33:],
        "forged jpeg": jpeg[:size_offset]
        + struct.pack(">H", 30_000) * 2
        + jpeg[size_offset + 4 :]
        + large_png,
    }
    assert apply(spark, is_readable, files) == dict(zip(files, [True, False, False]))
    features = collect_by_path(
        featurize(make_files_df(spark, files), HandcraftedExtractor()), "features"
    )
    assert features["large"][48:52] == [200, 0, 200, 200]
    assert not any(features["forged png"] + features["forged jpeg"])


def test_tiff_decoding_is_opt_in(spark):
    files = {
        "tiff": write_tiff(IMAGE),
        "cut": write_tiff(IMAGE)[:-9],
        "png": write_png(IMAGE),
    }
    assert apply(spark, is_readable, files) == {
        "tiff": False,
        "cut": False,
        "png": True,
    }
    assert apply(spark, image_format, files) == {
        "tiff": "tiff",
        "cut": "tiff",
        "png": "png",
    }
    decoded = apply(spark, lambda content: decode_pixels(content, tiff=True), files)
    assert decoded["tiff"] == decoded["png"] and decoded["cut"] is None


def test_codec_works_in_new_session_with_additional_jars(spark, tmp_path):
    new_session = spark.newSession()
    zipfile.ZipFile(tmp_path / "unrelated.jar", "w").close()
    new_session.sql(f"ADD JAR '{tmp_path}/unrelated.jar'")
    assert new_session.range(1).select(is_readable(F.lit(write_png(IMAGE)))).first()[0]
