"""Shared helpers for streams that read Parquet files from an inbox directory.

Each stream checkpoints to ``<stream_dir>/checkpoint`` and writes to ``<stream_dir>/table``. When
restarted with the same directory, it resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pixelgrove.runtime.storage import join_path


def read_inbox_stream(
    spark: SparkSession,
    inbox_dir: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in ``inbox_dir`` with an explicit schema."""
    options = (
        {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    )
    return spark.readStream.schema(schema).options(**options).parquet(inbox_dir)


def get_output_table_path(stream_dir: str) -> str:
    """Return the path of the stream's output table under ``stream_dir``."""
    return join_path(stream_dir, "table")


def start(
    writer: DataStreamWriter, stream_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``; if unset, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", join_path(stream_dir, "checkpoint"))
        .trigger(**trigger)
        .start()
    )
