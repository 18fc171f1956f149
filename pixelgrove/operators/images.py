"""Operators for labelling, validating, decoding and listing DataFrames of image files."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelgrove.functions.codec import decode_pixels, is_readable
from pixelgrove.functions.descriptors import HISTOGRAM_BINS, channel_totals
from pixelgrove.functions.paths import (
    IMAGE_EXTENSIONS,
    file_extension,
    parent_folder,
    label_from_path,
)
from pixelgrove.runtime.layout import join_group_stats


def with_label(files_df: DataFrame) -> DataFrame:
    """Add a ``label`` column with the name of each file's parent folder."""
    return files_df.withColumn("label", label_from_path("path"))


def validate_images(files_df: DataFrame) -> DataFrame:
    """Add an ``is_valid`` column indicating whether ``content`` is a complete image."""
    return files_df.withColumn("is_valid", is_readable("content"))


def filter_valid_images(files_df: DataFrame) -> DataFrame:
    """Keep only rows whose ``content`` is a complete image."""
    return files_df.filter(is_readable("content"))


def decode_images(files_df: DataFrame, *, keep_unreadable: bool = False) -> DataFrame:
    """Decode ``content`` into a ``pixels`` column.

    Unreadable files are dropped, or kept with null ``pixels`` if ``keep_unreadable`` is set.
    """
    pixels = decode_pixels("content")
    if keep_unreadable:
        return files_df.withColumn("pixels", pixels)
    # Avoid filtering on the decoded column: predicate pushdown would decode every file twice.
    return files_df.withColumn("pixels", F.explode(F.array_compact(F.array(pixels))))


def filter_by_extension(
    files_df: DataFrame, extensions: Sequence[str] = IMAGE_EXTENSIONS
) -> DataFrame:
    """Keep files matching ``extensions`` and add ``folder`` and ``extension`` columns."""
    parsed_df = files_df.withColumns(
        {"folder": parent_folder("path"), "extension": file_extension("path")}
    )
    return parsed_df.filter(F.col("extension").isin(list(extensions)))


def discover_images(
    files_df: DataFrame, extensions: Sequence[str] = IMAGE_EXTENSIONS
) -> DataFrame:
    """List image files based on extension alone, each with its folder's image count."""
    images_df = filter_by_extension(files_df.select("path"), extensions)
    folder_counts_df = images_df.groupBy("folder").agg(
        F.count("*").alias("folder_files")
    )
    return join_group_stats(images_df, folder_counts_df, "folder", size="folder_files")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_collections(collections: Mapping[str, DataFrame]) -> DataFrame:
    """Union named file collections into a single labelled listing.

    File content is not read for collections that already have a ``length`` column.
    """
    return union_all(
        with_label(files_df).select(
            F.lit(name).alias("collection"),
            "path",
            "label",
            "modification_time",
            (F.col("length") if "length" in files_df.columns else F.length("content"))
            .cast("bigint")
            .alias("length"),
        )
        for name, files_df in collections.items()
    )


def class_color_profile(images_df: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and histogram of pixel values per label and channel."""
    totals_df = images_df.select("label", F.inline(channel_totals("pixels")))
    # Use decimals: sums of squares overflow 64 bits for large classes, and doubles would suffer
    # catastrophic cancellation in the variance.
    num_samples, total, sum_squares = (
        F.sum(F.col(name).cast("decimal(38,0)"))
        for name in ("samples", "total", "squares")
    )
    bin_counts = (F.sum(F.col("histogram")[index]) for index in range(HISTOGRAM_BINS))
    return totals_df.groupBy("label", "channel").agg(
        F.count("*").alias("images"),
        (total.cast("double") / num_samples).alias("mean_value"),
        (F.sqrt(num_samples * sum_squares - total * total) / num_samples).alias(
            "std_value"
        ),
        F.array(*bin_counts).alias("histogram"),
    )
