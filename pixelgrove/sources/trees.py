"""Scan directory trees into tables of ``path``, ``modification_time``, ``length`` and ``content``.

Paths are relative to the root, so the rows do not depend on where the tree is stored.
"""

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelgrove.functions.paths import is_hidden, name_matches
from pixelgrove.runtime.layout import repartition_small_scan
from pixelgrove.runtime.storage import (
    join_path,
    resolve_existing_path,
    get_scan_size_bytes,
)
from pixelgrove.sources.tables import FILES_SCHEMA
from pixelgrove.sources.walking import list_files, read_contents, estimate_read_tasks

log = logging.getLogger(__name__)

SCAN_METHODS = ("walk", "list", "packed")

# By default Hadoop looks for a checksum file next to each local image, which is slow and fails on
# file names containing a colon.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


@dataclass(frozen=True)
class ScanConfig:
    """File filter and listing method for a scan.

    File names are matched case-sensitively against ``glob``, such as ``*.{jpg,png}``. Empty files
    are skipped, as are files and directories starting with ``_`` or a dot. ``method`` is one of:

    - ``walk``: list the tree on the executors, which scales to any number of files.
    - ``list``: use Spark's file source, for Hadoop file systems that Arrow cannot open. The listing
      is held on the driver, which is fine up to a few million files.
    - ``packed``: read the root as a Parquet table of files, which is fastest for many small files.
    """

    glob: str = "*.jpg"
    method: str = "walk"

    def __post_init__(self) -> None:
        if self.method not in SCAN_METHODS:
            raise ValueError(
                f"Unknown method {self.method!r}; choose one of {SCAN_METHODS}"
            )

    def takes(self) -> Column:
        """Return a predicate selecting non-empty, non-hidden files that match ``glob``."""
        return (
            name_matches("path", self.glob) & (F.col("length") > 0) & ~is_hidden("path")
        )


def scan_files(
    spark: SparkSession,
    root: str,
    config: ScanConfig = ScanConfig(),
    *,
    skipping: DataFrame | None = None,
) -> DataFrame:
    """Recursively scan the files under ``root``, a local directory or file system URI.

    Files whose ``path`` is in ``skipping`` are excluded; the ``walk`` method never opens them.
    """

    def filter_files(files_df: DataFrame) -> DataFrame:
        files_df = files_df.filter(config.takes())
        return (
            files_df
            if skipping is None
            else files_df.join(skipping, "path", "left_anti")
        )

    prefix = join_path(resolve_existing_path(spark, root), "")
    if config.method == "packed":
        return repartition_small_scan(
            filter_files(spark.read.schema(FILES_SCHEMA).parquet(root))
        )
    if config.method == "walk" or _has_filename_encoding_issue(spark, prefix):
        return read_contents(filter_files(list_files(spark, root)), root)
    files_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=config.glob)
        .options(**NO_CHECKSUM_OPTIONS)
        .load(_escape_glob(prefix))
    )
    relative_files_df = files_df.select(
        F.substr("path", F.lit(len(prefix) + 1)).alias("path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )
    # By default Spark packs at most 32 files into a task, however small they are.
    num_tasks = estimate_read_tasks(
        spark, files=0, total_bytes=get_scan_size_bytes(files_df)
    )
    return filter_files(relative_files_df.coalesce(num_tasks))


def scan_first_available(
    spark: SparkSession, roots: Mapping[str, str], config: ScanConfig = ScanConfig()
) -> DataFrame:
    """Run :func:`scan_files` on the first root that loads and add its name as ``root_name``."""
    failures = []
    for name, root in roots.items():
        try:
            return scan_files(spark, root, config).withColumn("root_name", F.lit(name))
        except (PySparkException, Py4JJavaError, OSError) as error:
            reason = str(getattr(error, "java_exception", error)).partition("\n")[0]
            failures.append(f"{name} ({reason})")
            log.warning("Cannot load root %s", failures[-1])
    raise FileNotFoundError("No image root can be loaded. Tried " + "; ".join(failures))


def _has_filename_encoding_issue(spark: SparkSession, root: str) -> bool:
    """Check for a local root on a non-UTF-8 JVM, which silently skips non-ASCII file names."""
    return (
        root.startswith("file:")
        and spark._jvm.System.getProperty("sun.jnu.encoding") != "UTF-8"
    )


def _escape_glob(text: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", text)
