"""Pixel-level transforms and statistics for the images in a file table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelgrove.functions import descriptors, hashes, pixels
from pixelgrove.functions.codec import decode_pixels
from pixelgrove.operators import augmentation, images
from pixelgrove.queries.inputs import image_files, photo_files

RESIZED_SIDE = 128
ROTATION_DEGREES = 20
DARKER, BRIGHTER = 0.8, 1.2


def _read_decoded_images(spark: SparkSession, folder: str) -> DataFrame:
    return images.decode_images(images.with_label(image_files(spark, folder)))


def _pixel_columns() -> list[Column | str]:
    return ["pixels.width", "pixels.height", F.col("pixels.data").alias("pixels")]


def decode_images(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each readable image to RGB pixels, regardless of format or color mode."""
    return _read_decoded_images(spark, folder).select(
        "path", "label", *_pixel_columns()
    )


def resize_images(spark: SparkSession, folder: str) -> DataFrame:
    """Resize each readable image to 128x128 (bicubic) and return the MD5 of its pixels."""
    resized_pixels = pixels.resize("pixels", RESIZED_SIDE, RESIZED_SIDE)
    digest = F.md5("pixels.data").alias("pixels_md5")
    resized_df = _read_decoded_images(spark, folder).withColumn(
        "pixels", resized_pixels
    )
    return resized_df.select("path", "pixels.width", "pixels.height", digest)


def normalize_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each readable image to a float tensor in [-1, 1] for use as network input."""
    tensor = pixels.normalize("pixels").alias("tensor")
    return _read_decoded_images(spark, folder).select(
        "path", "pixels.width", "pixels.height", tensor
    )


def rotate_images(spark: SparkSession, folder: str) -> DataFrame:
    """Rotate each readable image by 20 degrees, preserving its dimensions."""
    rotated_df = _read_decoded_images(spark, folder).withColumn(
        "pixels", pixels.rotate("pixels", ROTATION_DEGREES)
    )
    return rotated_df.select("path", *_pixel_columns())


def flip_images(spark: SparkSession, folder: str) -> DataFrame:
    """Flip each readable image horizontally."""
    flipped_df = _read_decoded_images(spark, folder).withColumn(
        "pixels", pixels.flip("pixels")
    )
    return flipped_df.select("path", *_pixel_columns())


def adjust_brightness(spark: SparkSession, folder: str) -> DataFrame:
    """Return 20% darker and 20% brighter versions of each readable image."""
    return _read_decoded_images(spark, folder).select(
        "path",
        "pixels.width",
        "pixels.height",
        pixels.adjust_brightness("pixels", DARKER)["data"].alias("darker"),
        pixels.adjust_brightness("pixels", BRIGHTER)["data"].alias("brighter"),
    )


def augment_images(spark: SparkSession, folder: str) -> DataFrame:
    """Augment each image deterministically and return it with the sampled parameters.

    Unreadable files pass through unchanged.
    """
    decoded_df = images.decode_images(image_files(spark, folder), keep_unreadable=True)
    unreadable_content = F.when(F.col("pixels").isNull(), F.col("content"))
    augmented_df = augmentation.augment_images(
        decoded_df.withColumn("original", unreadable_content)
    )
    width, height, pixel_data = _pixel_columns()
    return augmented_df.select(
        "path", width, height, "angle", "flipped", "factor", pixel_data, "original"
    )


def augment_photos_to_jpeg(spark: SparkSession, folder: str) -> DataFrame:
    """Return the photo table with readable photos replaced by deterministically augmented JPEGs."""
    return augmentation.augment_to_jpeg(images.with_label(photo_files(spark, folder)))


def to_grayscale(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each readable image to grayscale without rounding."""
    gray = descriptors.to_grayscale("pixels").alias("gray")
    return _read_decoded_images(spark, folder).select(
        "path", "pixels.width", "pixels.height", gray
    )


def color_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram with 16 bins per RGB channel for each readable image."""
    histogram = descriptors.color_histogram("pixels").alias("histogram")
    return _read_decoded_images(spark, folder).select("path", "label", histogram)


def channel_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-channel intensity, spread and range statistics for each readable image."""
    return _read_decoded_images(spark, folder).select(
        "path", F.inline(descriptors.channel_stats("pixels"))
    )


def gradient_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute horizontal and vertical gradient statistics for each readable image."""
    stats_df = _read_decoded_images(spark, folder).withColumn(
        "texture", descriptors.gradient_stats("pixels")
    )
    return stats_df.select("path", "texture.*")


def class_color_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate color statistics per class to show which classes are separable by color."""
    return images.class_color_profile(_read_decoded_images(spark, folder))


def perceptual_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 256-bit perceptual hash of each file, or null if the file is unreadable."""
    phash = hashes.perceptual_hash(decode_pixels("content")).alias("phash")
    return image_files(spark, folder).select("path", phash)
