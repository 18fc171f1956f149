"""Incremental feature store updates that avoid recomputing existing features."""

import logging
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelgrove.operators.extraction import Extractor, extract_features, featurize
from pixelgrove.operators.images import decode_images, filter_valid_images, with_label
from pixelgrove.runtime.layout import (
    top_n_per_group,
    filter_by_keys,
    bloom_semi_join,
    repartition_small_scan,
)
from pixelgrove.runtime.storage import materialize
from pixelgrove.sources.commits import AppendOnlyDataset, KeyedDataset
from pixelgrove.sources.tables import FEATURES_SCHEMA

log = logging.getLogger(__name__)

STORE_SCHEMA = (
    "path string, label string, modification_time timestamp, upload_id bigint, "
    "features array<float>"
)

VERSION_COLUMNS = ("path", "modification_time", "upload_id")

# An interrupted run loses at most one batch of work.
FILES_PER_BATCH = 100_000


class FeatureStore:
    """Stores features for the latest readable version of each path.

    Writes are atomic: an interrupted write is either fully applied or not applied at all.
    """

    def __init__(self, spark: SparkSession, root: str, extractor: Extractor) -> None:
        self.dataset = KeyedDataset(spark, root, STORE_SCHEMA, key=["path"])
        self.extractor = extractor

    def read(self) -> DataFrame:
        """Return the current row for each path."""
        return self.dataset.read()

    def rebuild(self, files: DataFrame) -> None:
        """Overwrite the store with features for the readable files, with a null ``upload_id``."""
        originals = files.withColumn("upload_id", F.lit(None).cast("bigint"))
        self.dataset.replace(self._featurized(originals))

    def merge(self, uploads: DataFrame, *, ties_by_id: bool = False) -> None:
        """Upsert each path's latest readable upload if it is strictly newer than the stored row.

        Timestamp ties between uploads are broken by the highest ``upload_id``. With ``ties_by_id``,
        this also applies to stored uploads, making the result independent of batch boundaries.
        """
        self.dataset.upsert(self.changes(uploads, ties_by_id=ties_by_id))

    def changes(self, uploads: DataFrame, *, ties_by_id: bool = False) -> DataFrame:
        """Return the rows that :meth:`merge` would upsert.

        Rows are ranked on the version columns alone, then featurized without shuffling content.
        """
        uploads = repartition_small_scan(uploads)
        order_by = [F.desc("modification_time"), F.desc("upload_id")]
        valid = filter_valid_images(uploads).select(*VERSION_COLUMNS)
        latest = materialize(
            top_n_per_group(valid, ["path"], order_by, 1, "_age").drop("_age")
        )
        # For a small batch, this scans just three columns of a large store and avoids shuffling it.
        stored = bloom_semi_join(self.dataset.versions(), latest.select("path"))
        old_version, new_version = (
            _version_sort_key(alias, ties_by_id) for alias in ("old", "new")
        )
        is_stale = [F.col("old.path") == F.col("new.path"), old_version >= new_version]
        upsert_keys = materialize(
            latest.alias("new").join(stored.alias("old"), is_stale, "left_anti")
        )
        features = self._featurized(bloom_semi_join(uploads, upsert_keys))
        deduplicated = top_n_per_group(
            features, list(VERSION_COLUMNS), ["path"], 1, "_delivery"
        )
        return deduplicated.join(upsert_keys, list(VERSION_COLUMNS), "left_semi")

    def _featurized(self, files: DataFrame) -> DataFrame:
        return extract_features(decode_images(with_label(files)), self.extractor)


def featurize_incremental(
    files: DataFrame,
    root: str,
    extractor: Extractor,
    files_per_slice: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append features for files missing from the dataset at ``root`` and return the full dataset.

    Each batch is committed separately, so a rerun resumes after the last committed batch. Batches
    consist of whole part files of the source table, so no content is read twice; a part file with
    more than ``files_per_slice`` pending rows gets its own batch. Each row records the 1-based
    ``attempt`` that wrote it.
    """
    dataset = AppendOnlyDataset(
        files.sparkSession, root, f"{FEATURES_SCHEMA}, attempt int"
    )
    stored = dataset.read()
    source_file = _source_file_column(files)
    attempt = 1 + (stored.agg(F.max("attempt")).first()[0] or 0)
    path_to_part = files.select("path", source_file.alias("part"))
    progress = materialize(
        path_to_part.join(stored.select("path", "attempt"), "path", "left")
    )
    for part_files, has_stored_rows in _plan_batches(progress, files_per_slice):
        log.info(
            "Attempt %d featurises %d parts from %s",
            attempt,
            len(part_files),
            part_files[0],
        )
        pending = files.filter(source_file.isin(part_files))
        # Each part file is committed atomically, so this join is only needed if the source changed.
        if has_stored_rows:
            missing = progress.filter(
                F.col("part").isin(part_files) & F.col("attempt").isNull()
            )
            pending = filter_by_keys(pending, missing.select("path"))
        features = featurize(repartition_small_scan(pending), extractor)
        dataset.append(features.withColumn("attempt", F.lit(attempt)))
    return dataset.read()


def _source_file_column(files: DataFrame) -> Column:
    """Return each row's source file path, or a constant if file metadata is unavailable."""
    try:
        return files.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return F.lit("the table")


def _plan_batches(
    progress: DataFrame, max_rows: int
) -> Iterator[tuple[list[str], bool]]:
    """Yield ``(part_files, has_stored_rows)`` for each batch of up to ``max_rows`` pending rows.

    A part file that exceeds the limit gets its own batch.
    """
    counts = progress.groupBy("part").agg(
        F.count_if(F.col("attempt").isNull()).alias("missing"),
        F.count("attempt").alias("stored"),
    )
    part_files = []
    batch_size = 0
    has_stored_rows = False
    for row in counts.filter(F.col("missing") > 0).orderBy("part").toLocalIterator():
        if part_files and batch_size + row.missing > max_rows:
            yield part_files, has_stored_rows
            part_files = []
            batch_size = 0
            has_stored_rows = False
        part_files.append(row.part)
        batch_size = batch_size + row.missing
        has_stored_rows = has_stored_rows or row.stored > 0
    if part_files:
        yield part_files, has_stored_rows


def _version_sort_key(alias: str, ties_by_id: bool) -> Column:
    """Build a sort key from the modification time and, with ``ties_by_id``, the upload ID.

    When breaking ties by ID, an original file (null ``upload_id``) takes precedence over uploads.
    """
    timestamp = F.col(f"{alias}.modification_time")
    upload_id = F.col(f"{alias}.upload_id")
    return (
        F.struct(timestamp, upload_id.isNull().alias("original"), upload_id)
        if ties_by_id
        else timestamp
    )
