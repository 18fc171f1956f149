"""Class counts, label indexing and filtering by class. Labels are always matched exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelgrove.runtime.layout import (
    collect_if_small,
    join_group_stats,
    filter_by_keys,
    with_row_number,
)
from pixelgrove.runtime.storage import materialize

# MLlib classifiers store per-class values in every tree node and every gradient.
MAX_MODEL_CLASSES = 100_000


def filter_labelled(rows: DataFrame) -> DataFrame:
    """Return the rows with a non-null label."""
    return rows.filter(F.col("label").isNotNull())


def filter_class(rows: DataFrame, label: str, *, exclude: bool = False) -> DataFrame:
    """Keep one class, or all other classes if ``exclude``. Unlabelled rows are always dropped."""
    return rows.filter(F.col("label") != label if exclude else F.col("label") == label)


def mark_class(rows: DataFrame, label: str) -> DataFrame:
    """Tag labelled rows one-vs-rest in a single pass: ``side`` is ``class`` or ``others``."""
    side = F.when(F.col("label") == label, "class").otherwise("others")
    return filter_labelled(rows).withColumn("side", side)


def class_distribution(rows: DataFrame) -> DataFrame:
    """Count the ``images`` per label; unlabelled rows form a separate group."""
    return rows.groupBy("label").agg(F.count("*").alias("images"))


def class_balance(rows: DataFrame) -> DataFrame:
    """Return each class's size, the minimum class size, and their ``ratio`` (minimum / size)."""
    sizes = class_distribution(filter_labelled(rows))
    sizes_with_min = sizes.withColumn("min_images", sizes.agg(F.min("images")).scalar())
    return sizes_with_min.withColumn("ratio", F.col("min_images") / F.col("images"))


def distinct_labels(rows: DataFrame) -> DataFrame:
    """Return each class's ``images`` count and ``label_index``: most frequent first, ties by label."""
    sizes = class_distribution(filter_labelled(rows))
    ranked = with_row_number(sizes, "label_index", F.desc("images"), "label")
    return ranked.withColumn("label_index", F.col("label_index") - 1.0)


def index_labels(rows: DataFrame) -> DataFrame:
    """Return the labelled rows with the ``label_index`` from :func:`distinct_labels`."""
    indexed = join_group_stats(
        filter_labelled(rows), distinct_labels(rows), "label", size="images"
    )
    return indexed.drop("images")


def class_sizes(rows: DataFrame) -> dict[str, int]:
    """Collect the row count of each class for model training, in label index order."""
    sizes = collect_if_small(
        class_distribution(filter_labelled(rows)), MAX_MODEL_CLASSES
    )
    if sizes is None:
        raise ValueError(
            f"A model cannot tell more than {MAX_MODEL_CLASSES} classes apart"
        )
    ordered = sizes.sort_by([("images", "descending"), ("label", "ascending")])
    return dict(zip(ordered["label"].to_pylist(), ordered["images"].to_pylist()))


def first_of_each_class(rows: DataFrame) -> DataFrame:
    """Return the row with the lowest path in each class, chosen without reading wide columns."""
    first_paths = (
        filter_labelled(rows).groupBy("label").agg(F.min("path").alias("path"))
    )
    return filter_by_keys(rows, first_paths)


def class_representatives(rows: DataFrame) -> DataFrame:
    """Return :func:`first_of_each_class` with a 1-based ``class_rank`` in label order."""
    first_rows = materialize(first_of_each_class(rows))
    ranks = with_row_number(first_rows.select("label"), "class_rank", "label")
    return ranks.withColumn("class_rank", F.col("class_rank").cast("int")).join(
        first_rows, "label"
    )
