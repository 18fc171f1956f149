"""Ingest directory trees into a table of valid images and quarantine invalid files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelgrove.functions.codec import image_format, image_size, is_readable
from pixelgrove.operators.images import union_all, with_label
from pixelgrove.runtime.storage import (
    join_path,
    resolve_existing_path,
    validate_no_path_overlap,
)
from pixelgrove.sources.datasets import overwrite_dataset
from pixelgrove.sources.trees import ScanConfig, scan_files


def ingest_directories(
    spark: SparkSession,
    roots: Mapping[str, str],
    results: str,
    scan: ScanConfig = ScanConfig(),
    *,
    tiff: bool = False,
) -> DataFrame:
    """Ingest files from ``roots``, keyed by collection name, and return the written rows.

    Overwrites two datasets under ``results``: ``images`` holds valid images with their format and
    dimensions, and ``quarantine`` holds all other scanned files. Both preserve the original bytes.
    Set ``tiff`` to also accept TIFF. Content is never shuffled; only invalid files are read twice.
    """
    images_path = join_path(results, "images")
    quarantine_path = join_path(results, "quarantine")
    for root in roots.values():
        validate_no_path_overlap(spark, resolve_existing_path(spark, root), images_path)
        validate_no_path_overlap(spark, root, quarantine_path)

    def scan_collections(ingested: DataFrame | None = None) -> DataFrame:
        def scan_collection(name: str) -> DataFrame:
            skipped = (
                None
                if ingested is None
                else ingested.filter(F.col("collection") == name)
            )
            files = scan_files(spark, roots[name], scan, skipping=skipped)
            return files.withColumn("collection", F.lit(name))

        return with_label(union_all(map(scan_collection, roots)))

    valid_files = scan_collections().filter(is_readable("content", tiff=tiff))
    size = image_size("content", tiff=tiff)
    images = valid_files.select(
        *("collection", "path", "label"),
        F.lit("stored").alias("status"),
        image_format("content").alias("format"),
        *(size[dimension].alias(dimension) for dimension in ("width", "height")),
        *("modification_time", "length", "content"),
    )
    images = overwrite_dataset(images, images_path)
    invalid_files = scan_collections(ingested=images).withColumn(
        "status", F.lit("quarantined")
    )
    return images.unionByName(
        overwrite_dataset(invalid_files.to(images.schema), quarantine_path)
    )
