"""Python worker configuration for processing large volumes of text with low memory usage."""

from pyspark.sql import SparkSession

from pixelgrove.runtime.shipping import distribute_package

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
ALLOCATOR_VARIABLE = "ARROW_DEFAULT_MEMORY_POOL"


def configure_workers(spark: SparkSession) -> None:
    """Distribute the package and limit executor off-heap memory usage for subsequent jobs.

    Arrow batches are kept small because each is buffered several times between the JVM and a
    worker; a text larger than the limit is still sent whole. Workers use the system allocator
    because Arrow's default pool retains freed memory while they are idle, so NumPy cannot reuse
    it. Existing deployment settings are not overridden.
    """
    distribute_package(spark)
    spark.sparkContext.environment.setdefault(ALLOCATOR_VARIABLE, "system")
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
