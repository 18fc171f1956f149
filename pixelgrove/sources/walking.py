"""List, read and write the files in a directory tree on the executors.

Spark's file sources skip hidden and empty files, and Spark has no sink that writes one file per
row. These functions support both through Arrow file systems (local, HDFS, S3, GCS and Azure). The
listing is a regular DataFrame, so it can be filtered and joined before any content is read.
"""

import math
import os
import posixpath
import re
import uuid
from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelgrove.runtime.shipping import distribute_package
from pixelgrove.runtime.storage import resolve_existing_path, materialize, qualify_path

ENTRIES_SCHEMA = (
    "path string, modification_time timestamp, length bigint, unvisited boolean"
)
ENTRY_ARROW_TYPE = pa.struct(
    {
        "path": pa.string(),
        "modification_time": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
        "unvisited": pa.bool_(),
    }
)

# Maximum number of entries a task buffers at a time. After listing this many under one directory,
# it defers the remaining subdirectories to the next pass, which runs with more parallelism.
ENTRIES_PER_VISIT = 10_000

# Opening a file takes about as long as reading this many bytes.
OPEN_COST_BYTES = 32 << 10
BYTES_PER_TASK = 128 << 20
BYTES_PER_BATCH = 16 << 20


def list_files(
    spark: SparkSession, root: str, entries_per_visit: int = ENTRIES_PER_VISIT
) -> DataFrame:
    """List the ``path``, ``modification_time`` and ``length`` of every file under ``root``."""
    list_entries = partial(
        _iter_listing_batches, resolve_existing_path(spark, root), entries_per_visit
    )
    distribute_package(spark)
    listing_df = None
    pending_dirs_df = spark.range(0, 1, 1, 1).select(F.lit("").alias("path"))
    while True:
        entries_df = materialize(
            pending_dirs_df.mapInArrow(list_entries, ENTRIES_SCHEMA)
        )
        listing_df = (
            entries_df if listing_df is None else listing_df.unionByName(entries_df)
        )
        pending_dirs_df = entries_df.filter("unvisited").select("path")
        if pending_dirs_df.isEmpty():
            return listing_df.filter(~F.col("unvisited")).drop("unvisited")
        pending_dirs_df = pending_dirs_df.repartition(
            4 * spark.sparkContext.defaultParallelism, "path"
        )


def read_contents(listing_df: DataFrame, root: str) -> DataFrame:
    """Add ``content`` to :func:`list_files` output, spreading each directory across tasks."""
    spark = listing_df.sparkSession
    distribute_package(spark)
    uri = qualify_path(spark, root)

    @F.arrow_udf("binary")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, base_path = resolve_filesystem(uri)
        for paths in batches:
            contents, buffered_bytes = [], 0
            for num_read, path in enumerate(paths.to_pylist(), start=1):
                with filesystem.open_input_file(base_path + path) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= BYTES_PER_BATCH or num_read == len(paths):
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0

    num_files, total_bytes = listing_df.agg(F.count("*"), F.sum("length")).first()
    repartitioned_df = listing_df.repartition(
        estimate_read_tasks(spark, num_files, total_bytes or 0), "path"
    )
    # Spark prunes the UDF column if it is unused. Marking it nondeterministic stops the optimizer
    # from duplicating the read.
    return repartitioned_df.withColumn("content", read.asNondeterministic()("path"))


def estimate_read_tasks(spark: SparkSession, files: int, total_bytes: int) -> int:
    """Estimate the number of read tasks, as a multiple of the core count so no core sits idle."""
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = math.ceil(
        (total_bytes + files * OPEN_COST_BYTES) / (num_cores * BYTES_PER_TASK)
    )
    return num_cores * max(num_waves, 1)


def write_tree(files: DataFrame, root: str) -> int:
    """Write each row's ``content`` to its ``path`` under ``root`` and return the file count.

    Each file is written atomically, so task retries and speculative execution are safe.
    """
    distribute_package(files.sparkSession)
    uri = qualify_path(files.sparkSession, root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(uri)
        for batch in batches:
            target_paths = [
                base_path + _validate_path(path) for path in batch["path"].to_pylist()
            ]
            for parent_dir in {
                posixpath.dirname(target_path) for target_path in target_paths
            }:
                filesystem.create_dir(parent_dir)
            for target_path, content in zip(target_paths, batch["content"].to_pylist()):
                _write_atomic(filesystem, target_path, content)
            yield pa.record_batch({"files": [len(target_paths)]})

    filesystem, base_path = resolve_filesystem(uri)
    filesystem.create_dir(base_path)
    counts_df = files.select("path", "content").mapInArrow(write, "files bigint")
    return counts_df.agg(F.sum("files")).first()[0] or 0


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified URI to its Arrow file system and a path with a trailing slash."""
    scheme, authority, path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(.*)", uri, re.S
    ).groups("")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    filesystem, root_path = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return filesystem, root_path.rstrip("/") + path.rstrip("/") + "/"


def _iter_listing_batches(
    uri: str, limit: int, folders: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield files and unvisited directories under ``folders`` in batches of at most ``limit``."""
    filesystem, base_path = resolve_filesystem(uri)
    start_dirs = (
        directory for batch in folders for directory in batch["path"].to_pylist()
    )
    entries = (
        entry
        for start_dir in start_dirs
        for entry in _walk(filesystem, base_path, start_dir, limit)
    )
    while batch := list(islice(entries, limit)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch, ENTRY_ARROW_TYPE))


def _walk(
    filesystem: fs.FileSystem, base_path: str, start_dir: str, entry_budget: int
) -> Iterator[tuple]:
    queue = deque([start_dir])
    while queue and entry_budget > 0:
        for path, mtime, size, is_dir in _iter_dir_entries(
            filesystem, base_path + queue.popleft()
        ):
            entry_budget -= 1
            if is_dir and entry_budget > 0:
                queue.append(path[len(base_path) :])
            else:
                yield path[len(base_path) :], mtime, size, is_dir
    yield from ((directory, None, None, True) for directory in queue)


def _iter_dir_entries(filesystem: fs.FileSystem, directory: str) -> Iterator[tuple]:
    """Yield a directory's entries, streaming local ones since Arrow only lists them all at once."""
    if filesystem.type_name != "local":
        for entry in filesystem.get_file_info(fs.FileSelector(directory)):
            yield entry.path, entry.mtime, entry.size, entry.type == fs.FileType.Directory
        return
    with os.scandir(directory.encode()) as entries:
        for entry in entries:
            if entry.is_file() or entry.is_dir():
                stat = entry.stat()
                yield entry.path.decode(), stat.st_mtime_ns // 1000, stat.st_size, entry.is_dir()


def _validate_path(path: str) -> str:
    if {"", ".", ".."} & set(path.split("/")):
        raise ValueError(f"{path!r} is not a plain path below the root")
    return path


def _write_atomic(filesystem: fs.FileSystem, target_path: str, content: bytes) -> None:
    # Object store writes are already atomic; local and HDFS writes need a temp file and a rename.
    needs_rename = filesystem.type_name in ("local", "hdfs")
    write_path = (
        f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}.part"
        if needs_rename
        else target_path
    )
    with filesystem.open_output_stream(write_path, compression=None) as file:
        file.write(content)
    if needs_rename:
        filesystem.move(write_path, target_path)
