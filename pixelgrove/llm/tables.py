"""DataFrame utilities shared by the text operators: checkpointing and skew-resistant joins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelgrove.runtime.layout import target_partition_count
from pixelgrove.runtime.storage import make_scratch_path

# Minimum number of salt buckets per key. The number used also always exceeds the task count.
MIN_SALTS = 256


def saved(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back to truncate the lineage."""
    path = make_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def null_to_empty(column: str = "text") -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def packed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return rows.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def unpack_columns(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Undo :func:`packed` and append ``new_columns``, replacing any columns of the same name."""
    retained_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in retained_names),
        *(column.alias(name) for name, column in new_columns.items()),
    )


def salted_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Left-join ``lookup``, which has one row per ``key``, salting to handle skew in ``rows``.

    A lookup row is replicated only to the salts that occur for its key, so rare keys stay cheap.
    ``salt_by`` can be any value that varies among the rows of a key.
    """
    rows = _add_salt(rows, salt_by)
    replicated_lookup = rows.select(key, "salt").distinct().join(lookup, key)
    return rows.join(replicated_lookup, [key, "salt"], "left").drop("salt")


def with_group_minimum(
    rows: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum ``value_col`` per ``key`` as ``output_col``, salting to handle hot keys."""
    rows = _add_salt(rows, F.col(value_col))
    minima = (
        rows.groupBy(key, "salt")
        .agg(F.min(value_col).alias(output_col))
        .withColumn(output_col, F.min(output_col).over(Window.partitionBy(key)))
    )
    return rows.join(minima, [key, "salt"], "left").drop("salt")


def _add_salt(rows: DataFrame, salt_by: Column) -> DataFrame:
    num_salts = max(MIN_SALTS, 2 * target_partition_count(rows.sparkSession))
    return rows.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)).cast("int")
    )
