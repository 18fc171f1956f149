"""Class label queries and deterministic sampling on a feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelgrove.operators import classes, sampling
from pixelgrove.queries.inputs import (
    RANDOM_DRAW_SQL,
    USABLE_ROWS_SQL,
    image_features,
    side_output_path,
    read_usable_features,
)
from pixelgrove.sources.datasets import overwrite_dataset

EXAMPLE_CLASS = "Velmora Red"

CLASS_SIZES_SQL = """(
    SELECT label, count(*) AS images FROM image_features WHERE label IS NOT NULL GROUP BY label
)"""


def _read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return classes.filter_labelled(image_features(spark, folder)).select(
        "path", "label"
    )


CLASS_SIDES_SQL = f"""
SELECT path, label, if(label = '{EXAMPLE_CLASS}', 'class', 'others') AS side
FROM image_features
WHERE label IS NOT NULL
"""


def filter_class(
    spark: SparkSession, folder: str, label: str = EXAMPLE_CLASS
) -> DataFrame:
    """Mark whether each labelled row belongs to the class ``label`` (one-vs-rest)."""
    return classes.mark_class(_read_labels(spark, folder), label)


CLASS_BALANCE_SQL = f"""
SELECT label, images, min(images) OVER () AS min_images, min_images / images AS ratio
FROM {CLASS_SIZES_SQL}
"""


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the size of each class with that of the smallest class."""
    return classes.class_balance(_read_labels(spark, folder))


CLASS_REPRESENTATIVES_SQL = f"""
SELECT label, (row_number() OVER (ORDER BY label))::INT AS class_rank,
       min(path) AS path, arg_min(features, path) AS features
FROM {USABLE_ROWS_SQL}
GROUP BY label
"""


def class_representatives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first usable row by path for each class."""
    return classes.class_representatives(read_usable_features(spark, folder))


LABEL_LIST_SQL = f"""
SELECT label, images, (row_number() OVER (ORDER BY images DESC, label) - 1)::DOUBLE AS label_index
FROM {CLASS_SIZES_SQL}
"""


def distinct_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each label with its row count and index, for mapping predictions back to labels."""
    return classes.distinct_labels(_read_labels(spark, folder))


INDEXED_LABELS_SQL = f"""
SELECT path, label, label_index FROM image_features JOIN ({LABEL_LIST_SQL}) USING (label)
"""


def index_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Add a numeric label index to each labelled row, with 0 for the most frequent class."""
    return classes.index_labels(_read_labels(spark, folder))


SPLIT_ROWS_SQL = f"""
SELECT path, label, if({RANDOM_DRAW_SQL.format("split")} < 0.2, 'test', 'train') AS split
FROM image_features
WHERE label IS NOT NULL
"""


def train_test_split(
    spark: SparkSession, folder: str, results: str | None = None
) -> DataFrame:
    """Assign each labelled row to an 80/20 train/test split based only on its path.

    Writes the split sizes to the ``counts`` table under ``results`` (default: a new shared folder).
    """
    overwrite_dataset(
        dataset_counts(spark, folder), side_output_path(spark, results, "counts")
    )
    return sampling.train_test_split(_read_labels(spark, folder))


SPLIT_COUNTS_SQL = f"""
SELECT count(*) AS total_images,
       count(*) FILTER (split = 'train') AS train_samples,
       count(*) FILTER (split = 'test') AS test_samples,
       count(DISTINCT label) AS num_classes
FROM ({SPLIT_ROWS_SQL})
"""


def dataset_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the labelled rows, training rows, test rows and classes."""
    return sampling.dataset_counts(
        sampling.train_test_split(_read_labels(spark, folder))
    )


SAMPLED_ROWS_SQL = f"""
SELECT path, label, features
FROM image_features
WHERE {RANDOM_DRAW_SQL.format("sample")} < 1000 / (SELECT count(*) FROM image_features)
"""


def sample_capped(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic uniform sample of about 1000 feature rows."""
    return sampling.sample_capped(image_features(spark, folder))


REBALANCED_ROWS_SQL = f"""
WITH planned AS (
    SELECT path, label, images, max(images) OVER () AS largest,
           row_number() OVER (
               PARTITION BY label ORDER BY {RANDOM_DRAW_SQL.format("rebalance")}, path
           ) AS position
    FROM image_features JOIN {CLASS_SIZES_SQL} USING (label)
)
SELECT path,
       unnest(generate_series(1, largest // images + (position <= largest % images)::INT))::INT
           AS copy_no,
       label
FROM planned
"""


def rebalance_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Oversample the labelled rows so that every class matches the size of the largest."""
    oversampled = sampling.rebalance_classes(_read_labels(spark, folder))
    return oversampled.select("path", F.col("copy_no").cast("int"), "label")
