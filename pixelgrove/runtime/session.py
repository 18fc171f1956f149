"""Spark session setup with defaults tuned for image and feature tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Default SQL settings, applied unless the deployment overrides them.
PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Vectors and images compress well, so even a few megabytes are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "512k",
    # Streaming state retains every upload ID, so use RocksDB to keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "pixelgrove", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library also works with any caller-provided session."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(map=settings or {})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in PREFERRED_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_sql_conf(
    spark: SparkSession, key: str, value: str | int | bool
) -> Iterator[None]:
    """Temporarily override a SQL setting for actions and streams started inside the block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
