"""Deterministic splitting, sampling and oversampling based on each row's path and a seed.

Unlike ``randomSplit`` and ``sample``, the results do not depend on partitioning or row order, and a
retried task selects the same rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelgrove.functions.draws import SEED, uniform_draw
from pixelgrove.operators.classes import filter_labelled
from pixelgrove.runtime.layout import target_partition_count, join_group_stats

TRAIN, TEST = "train", "test"

# Default test fraction and default sample size for plotting.
TEST_FRACTION = 0.2
SAMPLE_ROWS = 1000

# Each class is bucketed by its rows' random values, so only one bucket per class needs sorting.
SAMPLING_BUCKETS = 16_384

# Copies of a row are generated in chunks of this size, which can be spread across tasks.
COPIES_PER_RUN = 10_000


def train_test_split(
    rows: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``: ``test`` with probability ``test_share``, else ``train``. Not stratified."""
    is_test = uniform_draw("path", "split", seed) < test_share
    return rows.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def is_training() -> Column:
    """Return a predicate matching the training rows from :func:`train_test_split`."""
    return F.col("split") == TRAIN


def dataset_counts(split_df: DataFrame) -> DataFrame:
    """Return a single row with the total, training and test row counts and the class count."""
    return split_df.agg(
        F.count("*").alias("total_images"),
        F.count_if(is_training()).alias("train_samples"),
        F.count_if(~is_training()).alias("test_samples"),
        F.count_distinct("label").alias("num_classes"),
    )


def sample_capped(
    rows: DataFrame,
    sample_size: int = SAMPLE_ROWS,
    seed: int = SEED,
    total: int | None = None,
) -> DataFrame:
    """Uniformly sample about ``sample_size`` rows, or return all rows if there are fewer.

    Pass the row count as ``total``, if known, to avoid recomputing it.
    """
    row_count = rows.agg(F.count("*")).scalar() if total is None else F.lit(total)
    return rows.filter(uniform_draw("path", "sample", seed) * row_count < sample_size)


def compute_oversampling_counts(
    rows: DataFrame, seed: int = SEED, *, amplify: bool = False
) -> DataFrame:
    """Return the labelled rows with ``copies``, the repeat count needed to balance the classes.

    Every class is oversampled to the size of the largest. Copies are divided evenly among its rows,
    and the remainder goes to those with the lowest random values. With ``amplify``, a class of n
    rows instead grows to n * n / (smallest class size), which overweights the majority classes.
    """
    random_value = uniform_draw("path", "rebalance", seed)
    bucketed_df = filter_labelled(rows).withColumn(
        "_range", F.floor(random_value * SAMPLING_BUCKETS)
    )
    joined_df = join_group_stats(
        bucketed_df,
        _compute_remainder_cutoffs(bucketed_df, amplify),
        "label",
        size="_size",
    )

    # Only rows in the cutoff bucket, where a class's remainder runs out, need ranking.
    in_cutoff_bucket = F.col("_range") == F.col("_last_range")
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(random_value, "path")
    )
    in_earlier_bucket = F.col("_range") < F.col("_last_range")
    unranked_df = joined_df.filter(~in_cutoff_bucket).withColumn(
        "_extra", in_earlier_bucket
    )
    ranked_df = joined_df.filter(in_cutoff_bucket).withColumn(
        "_extra", rank <= F.col("_left_over")
    )
    copies = F.col("_share") + F.col("_extra").cast("int")
    return unranked_df.unionByName(ranked_df).select(
        *rows.columns, copies.alias("copies")
    )


def rebalance_classes(
    rows: DataFrame, seed: int = SEED, *, amplify: bool = False
) -> DataFrame:
    """Oversample rows per :func:`compute_oversampling_counts`, numbering copies in ``copy_no``."""
    first_copy = F.col("_first_copy")
    copies = F.col("copies")
    chunks_df = compute_oversampling_counts(rows, seed, amplify=amplify).withColumn(
        "_first_copy", F.explode(F.sequence(F.lit(1), copies, F.lit(COPIES_PER_RUN)))
    )
    copy_numbers = F.sequence(
        first_copy, F.least(first_copy + COPIES_PER_RUN - 1, copies)
    )
    repartitioned_df = chunks_df.repartition(
        target_partition_count(rows.sparkSession), "path", "_first_copy"
    )
    return repartitioned_df.select(
        *rows.columns, F.explode(copy_numbers).alias("copy_no")
    )


def _compute_remainder_cutoffs(bucketed_df: DataFrame, amplify: bool) -> DataFrame:
    """Compute each class's base copies per row, cutoff bucket and remainder for that bucket."""
    class_window = Window.partitionBy("label")
    bucket_counts_df = (
        bucketed_df.groupBy("label", "_range")
        .count()
        .withColumn("_size", F.sum("count").over(class_window))
        .withColumn(
            "_before",
            F.sum("count").over(class_window.orderBy("_range")) - F.col("count"),
        )
    )
    class_counts_df = bucketed_df.groupBy("label").count()
    class_size = F.col("_size")
    if amplify:
        target_size = F.round(
            class_size / class_counts_df.agg(F.min("count")).scalar() * class_size
        ).cast("bigint")
    else:
        target_size = class_counts_df.agg(F.max("count")).scalar()
    remainder = F.col("_target") % class_size - F.col("_before")
    return (
        bucket_counts_df.withColumn("_target", target_size)
        .filter((remainder >= 0) & (remainder < F.col("count")))
        .select(
            "label",
            "_size",
            F.expr("_target div _size").alias("_share"),
            F.col("_range").alias("_last_range"),
            remainder.alias("_left_over"),
        )
    )
