"""Incrementally update scaler statistics for a feature table without rereading old rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pixelgrove.operators.features import FEATURE_WIDTH, filter_usable_rows
from pixelgrove.operators.scaling import dimension_stats
from pixelgrove.runtime.session import temporary_sql_conf
from pixelgrove.sources.commits import KeyedDataset
from pixelgrove.streaming.inbox import start, get_output_table_path

SCALER_STATS_SCHEMA = (
    "dimension int, samples bigint, mean_value double, std_value double"
)

# The state is tiny regardless of table size, and each state partition writes files per micro-batch.
STATE_PARTITIONS = 4


def get_scaler_stats_table(spark: SparkSession, stream_dir: str) -> KeyedDataset:
    """Return the table that :func:`track_scaler_stats` maintains in ``stream_dir``."""
    return KeyedDataset(
        spark, get_output_table_path(stream_dir), SCALER_STATS_SCHEMA, key=["dimension"]
    )


def track_scaler_stats(
    features_df: DataFrame,
    stream_dir: str,
    width: int = FEATURE_WIDTH,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain running statistics over a stream's usable rows, with one state row per dimension."""

    def overwrite_stats(stats_df: DataFrame, batch_id: int) -> None:
        get_scaler_stats_table(stats_df.sparkSession, stream_dir).replace(stats_df)

    writer = dimension_stats(
        filter_usable_rows(features_df, width)
    ).writeStream.outputMode("complete")
    with temporary_sql_conf(
        features_df.sparkSession, "spark.sql.shuffle.partitions", STATE_PARTITIONS
    ):
        return start(writer.foreachBatch(overwrite_stats), stream_dir, interval)
