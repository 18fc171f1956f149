"""Prune each folder to a diverse subset of images using ``folder``, ``path`` and ``phash``.

These operators only compute which images to keep. They never modify or delete files.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelgrove.functions.codec import decode_pixels
from pixelgrove.functions.hashes import hamming_distance, is_valid_hash, perceptual_hash
from pixelgrove.operators.images import filter_by_extension
from pixelgrove.operators.traversal import farthest_first
from pixelgrove.runtime.layout import (
    target_partition_count,
    join_group_stats,
    filter_by_keys,
)
from pixelgrove.runtime.storage import materialize

# Default number of images to keep per folder.
KEEP_PER_FOLDER = 5

KEEP = "keep"
DROP = "drop"
UNREADABLE = "unreadable"

# Approximate rows per block when splitting a folder to compute pairwise distances.
BLOCK_ROWS = 1_000


def hash_images(files_df: DataFrame, *, tiff: bool = False) -> DataFrame:
    """Return ``path``, ``folder`` and ``phash`` for files with an image extension.

    ``phash`` is null for unreadable files.
    """
    phash = perceptual_hash(decode_pixels("content", tiff=tiff))
    return filter_by_extension(files_df).select("path", "folder", phash.alias("phash"))


def most_distant_image(hashes_df: DataFrame) -> DataFrame:
    """Return the image in each folder with the largest total distance to the others."""
    first_selected_df = farthest_first(hashes_df, picks=1).filter(
        F.col("pick_order") == 1
    )
    return first_selected_df.select("folder", "path", "total_distance", "images")


def diverse_subset(
    hashes_df: DataFrame, keep_count: int = KEEP_PER_FOLDER
) -> DataFrame:
    """Return the ``keep_count`` most diverse images per folder with their selection order."""
    selected_df = farthest_first(hashes_df, keep_count).filter(
        F.col("pick_order").isNotNull()
    )
    return selected_df.select("folder", "pick_order", "path", "nearest_distance")


def build_prune_manifest(
    hashes_df: DataFrame, keep_count: int = KEEP_PER_FOLDER
) -> DataFrame:
    """Return every file with its ``action`` and ``pick_order``.

    Unreadable files do not count towards ``keep_count``.
    """
    action = F.when(F.col("pick_order").isNull(), DROP).otherwise(KEEP)
    readable_df = farthest_first(hashes_df, keep_count).select(
        "path", "folder", "phash", action.alias("action"), "pick_order"
    )
    unreadable_df = hashes_df.filter(~is_valid_hash("phash")).select(
        "path", "folder", "phash", F.lit(UNREADABLE).alias("action")
    )
    return readable_df.unionByName(unreadable_df, allowMissingColumns=True)


def filter_kept_rows(df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Return the rows marked ``keep`` in the manifest."""
    return filter_by_keys(
        df, manifest_df.filter(F.col("action") == KEEP).select("path")
    )


def drop_pruned_rows(df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Remove rows marked ``drop``, retaining selected images, unreadable images and other files."""
    # Most rows are dropped, so join the wide table against the small set of remaining paths.
    dropped_df = manifest_df.filter(F.col("action") == DROP)
    return filter_by_keys(df, df.select("path").join(dropped_df, "path", "left_anti"))


def prune_summary(hashes_df: DataFrame, keep_count: int = KEEP_PER_FOLDER) -> DataFrame:
    """Count found, readable and dropped files per folder, plus a total row marked ``is_total``."""
    readable_count = F.count_if(is_valid_hash("phash"))
    folder_counts_df = hashes_df.groupBy("folder").agg(
        F.count("*").alias("files_found"),
        readable_count.alias("files_readable"),
        F.greatest(readable_count - keep_count, F.lit(0)).alias("files_dropped"),
    )
    total_df = folder_counts_df.agg(
        F.lit(True).alias("is_total"),
        F.lit(None).cast("string").alias("folder"),
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in folder_counts_df.columns[1:]
        ),
    )
    return total_df.unionByName(folder_counts_df.withColumn("is_total", F.lit(False)))


def diversity_gain(
    hashes_df: DataFrame, keep_count: int = KEEP_PER_FOLDER
) -> DataFrame:
    """Compute each pruned folder's mean pairwise distance before and after pruning.

    ``cover_radius`` is the maximum distance from a dropped image to its nearest kept image.
    """
    if keep_count < 2:
        raise ValueError("Distances between kept images need at least two of them")
    is_kept = F.col("pick_order").isNotNull()
    folder_stats_df = (
        farthest_first(hashes_df, keep_count)
        .filter(F.col("images") > keep_count)
        .groupBy("folder", "images")
        .agg(
            (F.avg("total_distance") / (F.col("images") - 1)).alias("mean_before"),
            F.collect_list(F.when(is_kept, F.col("phash"))).alias("kept"),
            F.max(F.when(~is_kept, F.col("nearest_distance"))).alias("cover_radius"),
        )
    )
    kept_hashes = [F.col("kept")[index] for index in range(keep_count)]
    distances = [hamming_distance(*pair) for pair in combinations(kept_hashes, 2)]
    mean_after = (sum(distances) / len(distances)).alias("mean_after")
    return folder_stats_df.select(
        "folder", "images", "mean_before", mean_after, "cover_radius"
    )


def nearest_kept_image(
    hashes_df: DataFrame, keep_count: int = KEEP_PER_FOLDER
) -> DataFrame:
    """Match each dropped image to the nearest kept image in its folder, with their distance.

    Each image is compared only with its folder's few kept images, so cost is linear in folder size.
    """
    traversal_df = materialize(
        farthest_first(hashes_df, keep_count).filter(F.col("images") > keep_count)
    )
    is_kept = F.col("pick_order").isNotNull()
    kept_images = F.collect_list(F.struct("path", "phash", "pick_order")).alias("picks")
    kept_by_folder_df = (
        traversal_df.filter(is_kept).groupBy("folder", "images").agg(kept_images)
    )

    def score_match(image: Column) -> Column:
        distance = hamming_distance(F.col("phash"), image["phash"]).alias("distance")
        return F.struct(
            distance, image["path"].alias("path"), image["pick_order"].alias("order")
        )

    dropped_df = traversal_df.filter(~is_kept).select("path", "folder", "phash")
    return (
        join_group_stats(dropped_df, kept_by_folder_df, "folder", size="images")
        .withColumn("kept", F.array_min(F.transform("picks", score_match)))
        .select("path", "folder", "kept.path", "kept.order", "kept.distance")
        .toDF("path", "folder", "kept_path", "pick_order", "distance")
    )


def pairwise_hamming(hashes_df: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Compute the Hamming ``distance`` between every pair of hashed images in each folder.

    Intended for inspection: the output is quadratic in folder size, so no other operator depends
    on it. Large folders are split into blocks and each block pair gets its own join key, so no task
    holds more than two blocks of a folder at a time.
    """
    valid_df = hashes_df.filter(is_valid_hash("phash")).select(
        "folder", "path", "phash"
    )
    blocks_per_folder = F.ceil(F.count("*") / block_rows).alias("blocks")
    large_folders_df = (
        valid_df.groupBy("folder").agg(blocks_per_folder).filter(F.col("blocks") > 1)
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    block = F.col("block")
    other_block = F.col("partner")
    join_keys = ["place", "row", "column"]
    replicated_df = (
        join_group_stats(valid_df, large_folders_df, "folder", "blocks", "left")
        .withColumn("block", F.pmod(F.xxhash64("path"), num_blocks))
        .withColumn(
            "partner", F.explode(F.sequence(F.lit(0).cast("bigint"), num_blocks - 1))
        )
    )

    def build_join_side(
        suffix: str, row_block: Column, column_block: Column
    ) -> DataFrame:
        keyed_df = replicated_df.select(
            # Wrap in a struct for a null-safe join, since files at the root have a null folder.
            F.struct("folder").alias("place"),
            row_block.alias("row"),
            column_block.alias("column"),
            F.col("path").alias(f"path_{suffix}"),
            F.col("phash").alias(f"phash_{suffix}"),
        )
        return keyed_df.repartition(
            target_partition_count(hashes_df.sparkSession), *join_keys
        )

    distance = hamming_distance(F.col("phash_a"), F.col("phash_b")).alias("distance")
    return (
        build_join_side("a", block, other_block)
        .join(build_join_side("b", other_block, block).hint("merge"), join_keys)
        .filter(F.col("path_a") < F.col("path_b"))
        .select("path_a", "path_b", "place.folder", distance)
    )
