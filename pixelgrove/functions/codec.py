"""Decode and encode image files stored in a binary column.

Spark's ``image`` source only decodes whole directories and accepts truncated files. These functions
apply the same Java runtime codecs to any binary column, batch or streaming. They run in the
executor JVM; ``ImageCodec.java`` is compiled on first use by Spark's bundled Janino compiler.

An image is never treated as corrupt because of its size. If its pixels exceed the 2 GiB row limit,
decoding raises an error.
"""

from importlib import resources
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pixelgrove.runtime.shipping import publish_archive

# The two leading magic bytes of each format, in hex.
SIGNATURES = {
    "FFD8": "jpeg",
    "8950": "png",
    "424D": "bmp",
    "4949": "tiff",
    "4D4D": "tiff",
}

_codec_by_context = WeakKeyDictionary()


def decode_pixels(content: Column | str, *, tiff: bool = False) -> Column:
    """Decode a complete JPEG, PNG or BMP to 8-bit RGB pixels; return null for anything else.

    The format is detected from the content. Greyscale and palette images are expanded to RGB, and
    alpha is dropped without blending. ``tiff`` also enables TIFF, here and in the functions below.
    """
    return _call_codec("decode", content, tiff)


def is_readable(content: Column | str, *, tiff: bool = False) -> Column:
    """Check whether the content is a complete image, regardless of size. Never returns null."""
    return _call_codec("isReadable", content, tiff)


def image_size(content: Column | str, *, tiff: bool = False) -> Column:
    """Read ``width`` and ``height`` from the header without decoding; zeros if it is missing."""
    return _call_codec("headerSize", content, tiff)


def image_format(content: Column | str) -> Column:
    """Detect the format from the magic bytes, even for truncated files; null if unrecognised."""
    formats = F.create_map(
        *(F.lit(part) for pair in SIGNATURES.items() for part in pair)
    )
    return formats[F.hex(F.substring(content, 1, 2))]


def encode_jpeg(pixels: Column | str) -> Column:
    """Encode ``pixels`` as baseline JPEG bytes."""
    return _call_codec("encodeJpeg", pixels)


def _call_codec(method_name: str, input_col: Column | str, *options: bool) -> Column:
    spark = SparkSession.active()
    if spark.sparkContext not in _codec_by_context:
        _codec_by_context[spark.sparkContext] = _install_codec(spark)
    column = F.col(input_col) if isinstance(input_col, str) else input_col
    return Column(
        getattr(_codec_by_context[spark.sparkContext], method_name)(
            column._jc, *options
        )
    )


def _install_codec(spark: SparkSession) -> JavaObject:
    """Compile the codec, distribute it to current and future executors, and return an instance."""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(resources.files(__package__).joinpath("ImageCodec.java").read_text())
    classes = compiler.getBytecodes()
    entries = ((name.replace(".", "/") + ".class", classes[name]) for name in classes)
    spark._jsc.addJar(publish_archive(spark, ".jar", entries))
    return compiler.getClassLoader().loadClass("pixelgrove.ImageCodec").newInstance()
