"""Partitioning and join utilities for balancing work on small, large and skewed tables."""

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelgrove.runtime.storage import materialize

# Maximum row count for broadcasting a narrow table, such as one with a row per class or folder.
BROADCAST_ROWS = 100_000

# The Bloom filter sets four bits in one 64-bit word per key, for a false positive rate of about 1%.
# Once it reaches its maximum size the rate rises, which adds work but does not affect results.
KEYS_PER_FILTER_WORD = 4
MAX_FILTER_WORDS = 1 << 23

# Approximate maximum number of rows per task when scanning stored vectors.
ROWS_PER_TASK = 1 << 16


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    Spark reads a small Parquet file with one or two tasks regardless of the per-row cost. Scans
    with more partitions than cores are returned unchanged, so large inputs are never shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() > num_cores:
        return rows
    return rows.repartition(num_cores)


def coalesce_small_partitions(materialized_df: DataFrame) -> DataFrame:
    """Coalesce a materialized table's small partitions to a multiple of the core count.

    This amortizes per-task overhead, such as loading a random forest or sending a scatter matrix,
    without a shuffle. Tasks that read and decode images produce only a few thousand rows each.
    """
    num_cores = materialized_df.sparkSession.sparkContext.defaultParallelism
    if materialized_df.rdd.getNumPartitions() <= num_cores:
        return materialized_df
    return materialized_df.coalesce(
        num_cores
        * max(math.ceil(materialized_df.count() / ROWS_PER_TASK / num_cores), 1)
    )


def target_partition_count(spark: SparkSession) -> int:
    """Return a partition count for stages that cost more than their shuffle size suggests."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def collect_if_small(rows: DataFrame, limit: int) -> pa.Table | None:
    """Collect ``rows`` as an Arrow table, or return None if there are more than ``limit``."""
    table = rows.limit(limit + 1).toArrow()
    return table if table.num_rows <= limit else None


def materialize_if_small(rows: DataFrame, limit: int | None = None) -> DataFrame | None:
    """Collect ``rows`` into a DataFrame that is safe to broadcast, or return None if too large."""
    table = collect_if_small(
        rows, BROADCAST_ROWS if limit is None else min(limit, BROADCAST_ROWS)
    )
    return (
        None if table is None else rows.sparkSession.createDataFrame(table, rows.schema)
    )


def materialize_for_reuse(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame for reuse, returning an in-memory copy if it is small."""
    rows = materialize(rows)
    small_df = materialize_if_small(rows)
    return rows if small_df is None else small_df


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small."""
    rows = materialize(rows)
    small_df = materialize_if_small(rows)
    return rows if small_df is None else F.broadcast(small_df)


def bloom_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows whose key is in ``keys``, plus Bloom filter false positives, without a shuffle.

    ``keys`` should already be materialized.
    """
    return _bloom_join(rows, keys, "left_semi")


def bloom_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly the rows that :func:`bloom_semi_join` excludes, without a shuffle."""
    return _bloom_join(rows, keys, "left_anti")


def _bloom_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join against a size-capped Bloom filter of ``keys``, broadcast as a table of 64-bit words."""
    num_words = min(keys.count() // KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS)
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(F.shiftright(key_hash, 24), F.lit(num_words))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in range(0, 24, 6)
    )
    one = F.lit(1).cast("bigint")
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_df = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_df), might_contain, how)


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a wide table to the rows whose key is in ``keys``.

    Small key sets are broadcast. Larger ones use a Bloom filter to prune rows before the shuffle.
    """
    keys = materialize(keys)
    small_df = materialize_if_small(keys)
    if small_df is not None:
        return rows.join(F.broadcast(small_df), keys.columns, "left_semi")
    return bloom_semi_join(rows, keys).join(keys, keys.columns, "left_semi")


def join_group_stats(
    rows: DataFrame,
    stats_df: DataFrame,
    key: str,
    size: str,
    how: str = "inner",
    limit: int | None = None,
) -> DataFrame:
    """Join the per-group statistics in ``stats_df`` to ``rows`` with a null-safe match on ``key``.

    A small ``stats_df`` is broadcast in full. Otherwise, only the largest groups by the ``size``
    column are broadcast and the rest use a shuffle join. Each shuffled group then has at most
    ``1 / limit`` of all rows, so no task receives a hot key. ``how`` is ``inner`` or ``left``.
    """
    limit = BROADCAST_ROWS if limit is None else min(limit, BROADCAST_ROWS)
    stats_df = materialize(stats_df.withColumnRenamed(key, "_group"))
    join_condition = F.col(key).eqNullSafe(F.col("_group"))
    small_df = materialize_if_small(stats_df, limit)
    if small_df is not None:
        return rows.join(F.broadcast(small_df), join_condition, how).drop("_group")
    hot_keys_df = F.broadcast(
        materialize_if_small(
            stats_df.orderBy(F.desc(size), "_group").limit(limit), limit
        )
    )
    remaining_df = rows.join(hot_keys_df, join_condition, "left_anti").join(
        stats_df, join_condition, how
    )
    return (
        rows.join(hot_keys_df, join_condition).unionByName(remaining_df).drop("_group")
    )


def with_row_number(rows: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """Add a global 1-based row number to a narrow DataFrame.

    ``order`` must define a total ordering. Large inputs are range-partitioned and numbered using
    per-partition offsets.
    """
    rows = materialize(rows)
    small_df = materialize_if_small(rows)
    if small_df is not None:
        row_number = F.row_number().over(Window.orderBy(*order))
        return small_df.coalesce(1).withColumn(name, row_number.cast("bigint"))
    partitioned_df = materialize(
        rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    partition_offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets_df = (
        partitioned_df.groupBy("_range")
        .count()
        .select("_range", partition_offset.alias("_offset"))
    )
    row_number = F.col("_offset") + F.row_number().over(
        Window.partitionBy("_range").orderBy(*order)
    )
    return (
        partitioned_df.join(broadcast_if_small(offsets_df), "_range")
        .withColumn(name, row_number)
        .drop("_range", "_offset")
    )


def top_n_per_group(
    rows: DataFrame,
    group_cols: list[Column | str],
    order: list[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``count`` rows per group, with a 1-based rank in ``rank_col``.

    Spark limits each group to ``count`` rows per task before the shuffle, so hot keys do not cause
    skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)
