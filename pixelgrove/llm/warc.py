"""Write web pages as WARC archives, and read archives of any size in parallel.

Archives have no index, and a payload may contain anything, even another archive. A task that starts
mid-file therefore cannot be sure of the record boundaries. It emits every candidate with the offset
of its successor; pointer jumping from the start of the file then finds the valid record chain, and
only those records are read. Payloads are never shuffled during the read.

Executors access the files through Arrow, which supports shared mounts, HDFS, S3 and GCS.
"""

import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelgrove.llm.tables import (
    salted_lookup,
    saved,
    null_to_empty,
    with_group_minimum,
)
from pixelgrove.llm.warc_format import (
    BLANK_LINE,
    REVISIT_PROFILE,
    ArchiveRange,
    encode_record,
    resolve_file_system,
    record_id,
)
from pixelgrove.runtime.layout import target_partition_count
from pixelgrove.runtime.shipping import distribute_package
from pixelgrove.runtime.storage import join_path, exists, qualify_path

# Maps output column names to WARC header fields.
HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "page-id",
    "refers_to_record": "warc-refers-to",
}
CANDIDATES_SCHEMA = "path string, offset long, successor long, exit long"
RANGES_PER_TASK = 16


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    compress: bool = True,
    crawled_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: pages with the smallest
    id become response records and the rest become revisit records. Null ids sort last, a null
    payload is written as empty and a null URL as ``about:blank``. Duplicate rows produce duplicate
    records; other columns are ignored.

    Returns the ``path`` and ``size`` of each archive; empty input produces none. Each task
    publishes its archive only once complete and under a fixed name, so a retry overwrites it.
    """
    spark = pages.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    distribute_package(spark)
    body = null_to_empty("html").cast("binary")
    rows = pages.select(
        "page_id", "url", body.alias("body"), F.sha2(body, 256).alias("digest")
    )
    is_revisit = (F.length("body") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(
        F.col("first")
    )
    rows = with_group_minimum(rows, "digest", "page_id", "first")
    rows = rows.withColumn("first", F.when(is_revisit, F.col("first")))
    date = (
        (crawled_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive, qualify_path(spark, folder), date, compress
    )
    return saved(
        rows.mapInArrow(write_partition, "path string, size long"), "archive-list"
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` and ``size`` of the archives under ``folder``."""
    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder, "binaryFile").select(
        "path", F.col("length").alias("size")
    )


def read_archives(
    archives: DataFrame, range_bytes: int = 4 << 20, strict: bool = True
) -> DataFrame:
    """Read all records from ``archives`` (``path``, ``size``) in ranges of ``range_bytes``.

    Each row has the record's ``path`` and ``offset``, the :data:`HEADER_FIELDS` as strings, its
    ``payload`` and the payload's SHA-256 as ``payload_digest``. An archive whose record chain ends
    before the end of the file raises an error; if ``strict`` is false, the records before the
    corruption are returned instead.
    """
    spark = archives.sparkSession
    distribute_package(spark)
    archives = archives.select("path", "size").filter(F.col("size") > 0).distinct()
    total_size, max_size = (
        size or 0 for size in archives.agg(F.sum("size"), F.max("size")).first()
    )
    num_tasks = max(
        target_partition_count(spark), total_size // range_bytes // RANGES_PER_TASK
    )
    start_offsets = F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))
    ranges = archives.select("path", F.explode(start_offsets).alias("offset"))
    ranges = ranges.withColumn("exit", F.col("offset") + range_bytes).repartition(
        num_tasks
    )
    candidates = saved(
        ranges.mapInArrow(_find_candidates, CANDIDATES_SCHEMA), "record-candidates"
    )
    reachable_ranges = _find_reachable_ranges(candidates, -(-max_size // range_bytes))
    if strict:
        end_offsets = reachable_ranges.select("path", F.col("exit").alias("size"))
        if (
            corrupt_archive := archives.join(end_offsets, ["path", "size"], "left_anti")
            .orderBy("path")
            .first()
        ):
            raise ValueError(
                f"The records of {corrupt_archive.path} break off before its end"
            )
    schema = ", ".join(
        f"{name} string" for name in ("path", *HEADER_FIELDS, "payload_digest")
    )
    partitioned_ranges = reachable_ranges.repartition(num_tasks)
    return partitioned_ranges.mapInArrow(
        _read_records, f"{schema}, offset long, payload binary"
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each page record's full payload size and digest, and the page a revisit refers to.

    These are null for a revisit whose response is missing from ``records``.
    """
    is_revisit = F.col("record_type") == "revisit"
    response_id = F.when(is_revisit, F.col("refers_to_record")).otherwise(
        F.col("record_id")
    )
    pages = records.filter(F.col("record_type").isin("response", "revisit")).select(
        F.col("page_id").try_cast("long").alias("page_id"),
        *("url", "record_type", "offset", "payload_digest"),
        F.length("payload").cast("long").alias("payload_bytes"),
        response_id.alias("holder"),
    )
    pages = saved(pages, "page-records")
    lookup_columns = dict(
        payload_bytes="payload_bytes", payload_digest="payload_digest", first="page_id"
    )
    responses = (
        pages.filter(~is_revisit)
        .groupBy("holder")
        .agg(*(F.min(column).alias(name) for name, column in lookup_columns.items()))
    )
    return salted_lookup(
        pages.drop(*lookup_columns), responses, "holder", F.col("offset")
    ).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type"),
        F.when(is_revisit, F.col("first")).alias("refers_to"),
        "url",
    )


def _find_reachable_ranges(candidates: DataFrame, max_chain_length: int) -> DataFrame:
    """Find the record ranges (``offset`` to ``exit``) reachable from the start of each file.

    Uses pointer jumping: after r iterations, each range points 2**r ranges ahead and the first
    2**r are marked as reached.
    """
    entry_offsets = candidates.select(
        "path", F.explode(F.array("exit", F.lit(0))).alias("offset")
    )
    ranges = candidates.drop("successor").join(
        entry_offsets.distinct(), ["path", "offset"], "left_semi"
    )
    ranges = ranges.withColumns(
        {"jump": F.col("exit"), "reached": F.col("offset") == 0}
    )
    for _ in range(max(max_chain_length - 1, 0).bit_length()):
        ranges = saved(ranges, "record-chain")
        next_pointers = ranges.select("path", "offset", "jump").toDF(
            "path", "jump", "onward"
        )
        reached_targets = ranges.filter("reached").select("path", "jump", "reached")
        ranges = (
            ranges.join(next_pointers, ["path", "jump"], "left")
            .join(
                reached_targets.toDF("path", "offset", "landed"),
                ["path", "offset"],
                "left",
            )
            .withColumns(
                {"jump": F.col("onward"), "reached": F.coalesce("landed", "reached")}
            )
            .drop("onward", "landed")
        )
    return saved(
        ranges.filter("reached").select("path", "offset", "exit"), "record-chain"
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _iter_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, ArchiveRange]]:
    for row in _iter_rows(batches):
        file_system, path = resolve_file_system(row["path"])
        with file_system.open_input_file(path) as file:
            yield row["path"], ArchiveRange(file, row["offset"], row["exit"])


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each candidate's successor and the ``exit`` where its chain leaves the range or ends."""
    for path, archive_range in _iter_ranges(batches):
        exit_offsets, rows = {}, []
        for offset, successor in sorted(archive_range.candidates(), reverse=True):
            exit_offsets[offset] = exit_offsets.get(successor, successor)
            rows.append(
                dict(
                    path=path,
                    offset=offset,
                    successor=successor,
                    exit=exit_offsets[offset],
                )
            )
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    string_fields = dict.fromkeys(
        ["path", *HEADER_FIELDS, "payload_digest"], pa.string()
    )
    schema = pa.schema(string_fields | {"offset": pa.int64(), "payload": pa.binary()})
    for path, archive_range in _iter_ranges(batches):
        rows = []
        for offset, fields, block in archive_range.records():
            is_http = fields.get("content-type", "").startswith("application/http")
            payload = block.partition(BLANK_LINE)[2] if is_http else block
            row = {column: fields.get(field) for column, field in HEADER_FIELDS.items()}
            row["payload_digest"] = hashlib.sha256(payload).hexdigest()
            rows.append(row | {"path": path, "offset": offset, "payload": payload})
        yield pa.RecordBatch.from_pylist(rows, schema)


def _write_archive(
    folder: str, date: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = _iter_rows(batches)
    if (first := next(pages, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():05d}.warc" + ".gz" * compress
    file_system, root = resolve_file_system(folder)
    file_system.create_dir(root)
    temp_path = join_path(root, f"_{uuid.uuid4().hex}.draft")
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        size = sum(
            archive.write(_encode_page_record(date, compress, **page))
            for page in chain([first], pages)
        )
    file_system.move(temp_path, join_path(root, file_name))
    yield pa.record_batch({"path": [join_path(folder, file_name)], "size": [size]})


def _encode_page_record(
    date: str, compress: bool, page_id, url, body: bytes, digest: str, first
) -> bytes:
    """Encode a response record, or a revisit with no payload if it duplicates page ``first``."""
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    http_header = http_header % len(body) + BLANK_LINE
    if first is None:
        return encode_record(fields, http_header + body, compress)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": record_id(first, digest),
    }
    return encode_record(
        fields | {"WARC-Type": "revisit"} | revisit_fields, http_header, compress
    )
