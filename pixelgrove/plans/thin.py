"""Jobs that prune each folder to its most diverse images without modifying the source."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelgrove.functions.paths import parent_folder
from pixelgrove.operators.extraction import Extractor, featurize
from pixelgrove.operators.images import filter_by_extension
from pixelgrove.operators.thinning import (
    DROP,
    KEEP_PER_FOLDER,
    hash_images,
    filter_kept_rows,
    build_prune_manifest,
    prune_summary,
    drop_pruned_rows,
)
from pixelgrove.plans.featurize import FEATURES_FOLDER
from pixelgrove.runtime.layout import repartition_small_scan
from pixelgrove.runtime.storage import (
    join_path,
    list_entry_names,
    materialize,
    validate_no_path_overlap,
    validate_no_inputs_in_target,
)
from pixelgrove.sources.datasets import overwrite_dataset
from pixelgrove.sources.walking import list_files, read_contents, write_tree

log = logging.getLogger(__name__)


def thin_tree(
    spark: SparkSession,
    root: str,
    output_root: str,
    keep: int = KEEP_PER_FOLDER,
    *,
    resume: bool = False,
    tiff: bool = False,
) -> DataFrame:
    """Copy ``root`` to ``output_root``, excluding pruned images, and return the manifest.

    ``output_root`` must be missing or empty unless ``resume`` is set to finish an interrupted copy.
    TIFF files are only pruned if ``tiff`` is set; otherwise they are kept, like unreadable files.
    """
    listing = list_files(spark, root)
    validate_no_path_overlap(spark, root, output_root)
    if not resume and list_entry_names(spark, output_root):
        raise FileExistsError(f"The new root {output_root} is not empty")
    images = read_contents(filter_by_extension(listing).select(listing.columns), root)
    manifest = materialize(
        build_prune_manifest(materialize(hash_images(images, tiff=tiff)), keep)
    )
    written_count = write_tree(
        read_contents(drop_pruned_rows(listing, manifest), root), output_root
    )
    dropped_count = manifest.filter(F.col("action") == DROP).count()
    log.info(
        "Dropped %d files; %d stay in %s", dropped_count, written_count, output_root
    )
    return manifest


def thin_table(
    files: DataFrame, results: str, keep: int = KEEP_PER_FOLDER, *, tiff: bool = False
) -> DataFrame:
    """Prune a table of files and return the written manifest.

    Overwrites three datasets under ``results``: ``manifest``, ``remaining_files`` (with the source
    columns) and ``summary`` (counts of found, readable and dropped files per folder).
    """
    validate_no_inputs_in_target(files, results)
    hashes = materialize(hash_images(repartition_small_scan(files), tiff=tiff))
    decisions = build_prune_manifest(hashes, keep).drop("phash")
    manifest = overwrite_dataset(decisions, join_path(results, "manifest"))
    overwrite_dataset(
        drop_pruned_rows(files, manifest), join_path(results, "remaining_files")
    )
    summary = overwrite_dataset(
        prune_summary(hashes, keep), join_path(results, "summary")
    )
    total = summary.filter("is_total").first()
    log.info(
        "Found %d images, of which %d are readable and %d dropped",
        total.files_found,
        total.files_readable,
        total.files_dropped,
    )
    return manifest


def thin_and_featurize(
    files: DataFrame, results: str, extractor: Extractor, keep: int = KEEP_PER_FOLDER
) -> DataFrame:
    """Write features for images kept after pruning to ``<results>/features`` and read them back."""
    output_path = join_path(results, FEATURES_FOLDER)
    validate_no_inputs_in_target(files, output_path)
    files = repartition_small_scan(files)
    manifest = build_prune_manifest(materialize(hash_images(files)), keep)
    features = featurize(filter_kept_rows(files, manifest), extractor)
    output = features.select(
        "path", parent_folder("path").alias("folder"), "label", "features"
    )
    return overwrite_dataset(output, output_path)
