"""Utilities for the cluster's shared directory and small-file I/O on any Hadoop file system."""

import posixpath
import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def is_one_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all executors on the driver's host."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors see, as named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster must name one, since a
    folder on one machine is invisible to the others and is lost with it.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_one_machine(spark):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="pixelgrove-"))
    return configured_dir or sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return join_path(get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def join_path(base_path: str, *parts: str) -> str:
    """Join ``base_path`` and ``parts`` with forward slashes."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI in the format used by Spark's file sources."""
    return _resolve(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def resolve_existing_path(spark: SparkSession, path: str) -> str:
    """Like :func:`qualify_path`, but raise ``FileNotFoundError`` if the path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    return qualify_path(spark, path)


def list_entry_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names directly under a small directory, or ``[]`` if it does not exist."""
    file_system, hadoop_path = _resolve(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_scan_size_bytes(scan_df: DataFrame) -> int:
    """Return the total input size of a plain file scan, using Spark's existing file listing."""
    return int(scan_df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def validate_no_path_overlap(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if ``target`` equals, contains or is nested under ``source``.

    Writing to such a target would modify the source.
    """
    shorter, longer = sorted(
        join_path(qualify_path(spark, path), "") for path in (source, target)
    )
    if longer.startswith(shorter):
        raise ValueError(f"The target {target} overlaps the source {source}")


def validate_no_inputs_in_target(source_df: DataFrame, target: str) -> None:
    """Raise ``ValueError`` if ``target`` contains input files of ``source_df``."""
    sample_file_by_dir = {
        posixpath.dirname(file): file for file in source_df.inputFiles()
    }
    for file in sample_file_by_dir.values():
        validate_no_path_overlap(source_df.sparkSession, unquote(file), target)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write ``content`` to a new file and return its encoded URI."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return hadoop_path.toUri().toString()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)
