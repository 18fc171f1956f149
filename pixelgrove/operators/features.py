"""Inspect and clean feature tables, which have ``path``, ``label`` and a ``features`` array."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelgrove.functions.vectors import (
    pad_and_fill_nulls,
    is_finite_vector,
    zeros_if_missing,
)

# The dimension of the default network's final feature map after pooling.
FEATURE_WIDTH = 1280


def project_features(
    df: DataFrame, key_col: str, label_col: str, features_col: str
) -> DataFrame:
    """Project a unique key, a label and a numeric array column onto the feature table schema."""
    return df.select(
        F.col(key_col).cast("string").alias("path"),
        F.col(label_col).cast("string").alias("label"),
        F.col(features_col).cast("array<float>").alias("features"),
    )


def filter_finite_vectors(df: DataFrame, width: int = FEATURE_WIDTH) -> DataFrame:
    """Keep rows with exactly ``width`` finite features. Null or empty vectors are kept as zeros."""
    is_missing = F.col("features").isNull() | (F.size("features") == 0)
    valid_df = df.filter(is_missing | is_finite_vector(F.col("features"), width))
    return valid_df.withColumn("features", zeros_if_missing("features", width))


def filter_usable_rows(df: DataFrame, width: int = FEATURE_WIDTH) -> DataFrame:
    """Keep the rows usable for training: labelled rows that pass :func:`filter_finite_vectors`."""
    return filter_finite_vectors(df.filter(F.col("label").isNotNull()), width)


def conform_feature_vectors(df: DataFrame, width: int = FEATURE_WIDTH) -> DataFrame:
    """Replace ``features`` with ``dense_features``, an array of exactly ``width`` non-null doubles."""
    dense = pad_and_fill_nulls(F.col("features"), width).cast("array<double>")
    return df.withColumn("dense_features", dense).drop("features")


def feature_shape(df: DataFrame, width: int = FEATURE_WIDTH) -> DataFrame:
    """Return a one-row summary of the row count, null vector count and vector lengths."""
    size = F.array_size("features")
    return df.agg(
        F.count("*").alias("row_count"),
        F.count_if(size.isNull()).alias("null_vectors"),
        F.min(size).alias("min_width"),
        F.max(size).alias("max_width"),
        F.count_if(size != width).alias("wrong_width"),
    )


def preview(df: DataFrame, count: int = 5, key_col: str = "path") -> DataFrame:
    """Return the first ``count`` rows ordered by a unique key, numbered in ``row_no``.

    The keys are collected first, reading only the key column. Predicate pushdown then lets the
    Parquet scan skip nearly all of the wide rows.
    """
    keys = [row[key_col] for row in df.select(key_col).orderBy(key_col).take(count)]
    first_rows = df.filter(F.col(key_col).isin(keys)).orderBy(key_col).limit(count)
    return first_rows.select(
        F.row_number().over(Window.orderBy(key_col)).alias("row_no"), "*"
    )
