"""Native Spark expressions for feature vectors, which are stored as plain arrays outside MLlib."""

import math

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def zeros(width: int) -> Column:
    """Return a vector of ``width`` zeros."""
    return F.array_repeat(F.lit(0).cast("float"), width)


def zeros_if_missing(values: Column | str, width: int) -> Column:
    """Replace a null or empty array with ``width`` zeros."""
    return F.coalesce(F.nullif(values, F.array()), zeros(width))


def is_finite_vector(values: Column, width: int) -> Column:
    """Check whether the array has exactly ``width`` elements, none null, NaN or infinite."""
    # Spark sorts NaN above infinity, so checking the maximum detects both.
    return _is_complete_vector(values, width) & (F.array_max(values) < math.inf)


def pad_or_truncate(values: Column, width: int) -> Column:
    """Truncate an array to ``width`` or right-pad it with zeros. A null array becomes all zeros."""
    return F.slice(F.concat(F.coalesce(values, F.array()), zeros(width)), 1, width)


def pad_and_fill_nulls(values: Column, width: int) -> Column:
    """Apply :func:`pad_or_truncate` and replace null elements with zeros."""
    zero = F.lit(0).cast("float")
    filled = F.transform(
        pad_or_truncate(values, width), lambda value: F.coalesce(value, zero)
    )
    # transform is interpreted element by element, so skip it for arrays that are already complete.
    return F.when(_is_complete_vector(values, width), values).otherwise(filled)


def to_vector(values: Column | str, width: int) -> Column:
    """Convert an array to a dense MLlib vector. A null or empty array becomes ``width`` zeros."""
    return array_to_vector(zeros_if_missing(values, width))


def to_array(vector: Column | str) -> Column:
    """Convert an MLlib vector to an array of doubles."""
    return vector_to_array(vector)


def component_names(count: int, prefix: str = "PC") -> list[str]:
    """Return the column names ``<prefix>1`` to ``<prefix><count>``."""
    return [f"{prefix}{number}" for number in range(1, count + 1)]


def component_columns(column_name: str, count: int, prefix: str = "PC") -> list[Column]:
    """Extract the first ``count`` elements of an array column as numbered columns."""
    names = component_names(count, prefix)
    return [
        F.expr(f"get(`{column_name}`, {index}) AS `{name}`")
        for index, name in enumerate(names)
    ]


def leading_components(column_name: str) -> list[Column]:
    """Extract the first two components as the plot coordinates ``pca_1`` and ``pca_2``."""
    return component_columns(column_name, 2, prefix="pca_")


def euclidean_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the Euclidean distance between two equal-length arrays in double precision."""
    diffs = F.zip_with(left, right, lambda a, b: a.cast("double") - b)
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff))


def pool_features(feature_map: Column | str, channels: int) -> Column:
    """Apply global average pooling to a flattened, channels-last feature map."""
    last_index = F.size(feature_map) - 1

    def channel_mean(channel: Column) -> Column:
        offsets = F.sequence(channel, last_index, F.lit(channels))
        total = F.aggregate(
            offsets, F.lit(0.0), lambda acc, i: acc + F.get(feature_map, i)
        )
        return (total * channels / F.size(feature_map)).cast("float")

    return F.when(
        last_index >= 0,
        F.transform(F.sequence(F.lit(0), F.lit(channels - 1)), channel_mean),
    )


def _is_complete_vector(values: Column, width: int) -> Column:
    """Check whether the array has ``width`` elements, none null or -inf. Never returns null."""
    # array_contains returns null, not false, if there is no match and the array has a null element.
    has_neg_inf = F.array_contains(values, F.lit(-math.inf).cast("float"))
    return F.coalesce((F.size(values) == width) & ~has_neg_inf, F.lit(False))
