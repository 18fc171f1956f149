"""Farthest-first traversal of each folder's hashes (Gonzalez, 1985), without a pairwise join.

The first row selected has the largest total Hamming distance to the rest of its folder. That total
is derived from per-folder bit counts: at each position, a row differs either from all rows with the
bit set or from all rows with it unset. Each later step selects the row farthest from its nearest
selected row. Cost is linear in folder size, and all ties are broken by lowest path.

Small folders are grouped and traversed with a single shuffle. Folders above a size threshold are
never collected into one task: each step runs as a distributed aggregation over their rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelgrove.functions.batches import map_batches
from pixelgrove.functions.hashes import HASH_WORDS, hamming_distance, is_valid_hash
from pixelgrove.runtime.layout import join_group_stats, materialize_for_reuse
from pixelgrove.runtime.shipping import distribute_package
from pixelgrove.runtime.storage import materialize

# Maximum number of rows per folder to collect in a single task.
MAX_COLLECTED_GROUP_ROWS = 10_000

# Maximum number of large folders whose bit counts and selections (a few KB each) are broadcast.
MAX_BROADCAST_FOLDERS = 10_000

TRAVERSAL_COLUMNS = ("total_distance", "pick_order", "nearest_distance")
TRAVERSAL_SCHEMA = (
    "array<struct<total_distance:bigint,pick_order:int,nearest_distance:int>>"
)


def farthest_first(
    hashes_df: DataFrame,
    picks: int,
    num_words: int = HASH_WORDS,
    max_group_rows: int = MAX_COLLECTED_GROUP_ROWS,
) -> DataFrame:
    """Return ``folder``, ``path``, ``phash`` and traversal results for each row with a valid hash.

    ``images`` is the folder's valid hash count and ``total_distance`` sums the row's distances to
    those hashes. ``pick_order`` starts at 1 and is null for unselected rows. ``nearest_distance``
    is the distance to the nearest selected row; for selected rows, only earlier selections count.
    """
    if picks < 1:
        raise ValueError("A traversal picks at least one image per folder")
    valid_df = hashes_df.filter(is_valid_hash("phash", num_words)).select(
        "folder", "path", "phash"
    )
    folder_sizes_df = valid_df.groupBy("folder").agg(F.count("*").alias("images"))
    large_folders_df = materialize_for_reuse(
        folder_sizes_df.filter(F.col("images") > max_group_rows)
    )
    if large_folders_df.isEmpty():
        return _traverse_grouped(valid_df, picks)
    joined_df = _join_folder_stats(valid_df, large_folders_df, "left")
    small_groups_df = joined_df.filter(F.col("images").isNull()).drop("images")
    large_groups_df = joined_df.filter(F.col("images").isNotNull()).drop("images")
    return _traverse_grouped(small_groups_df, picks).unionByName(
        _traverse_distributed(large_groups_df, picks, num_words)
    )


def _traverse_grouped(df: DataFrame, picks: int) -> DataFrame:
    def traverse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for folders in batches:
            offsets = folders.offsets.to_numpy() - folders.offsets[0].as_py()
            folder_hashes = np.split(_hashes_to_words(folders.flatten()), offsets[1:-1])
            traversals = [_traverse_folder(hashes, picks) for hashes in folder_hashes]
            total_distances, order, min_distances = (
                np.concatenate(column) for column in zip(*traversals)
            )
            result_arrays = [
                total_distances,
                pa.array(order, mask=order == 0),
                pa.array(min_distances, mask=order == 1),
            ]
            yield pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(result_arrays, TRAVERSAL_COLUMNS)
            )

    sorted_images = F.sort_array(F.collect_list(F.struct("path", "phash")))
    return (
        df.groupBy("folder")
        .agg(F.count("*").alias("images"), sorted_images.alias("members"))
        .withColumn("places", map_batches(traverse, TRAVERSAL_SCHEMA, "members.phash"))
        .select("folder", "images", F.inline(F.arrays_zip("members", "places")))
        .select("folder", "members.*", "images", "places.*")
    )


def _traverse_folder(
    hashes: np.ndarray, picks: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each hash's total distance, selection order (0 if unselected) and nearest distance.

    ``hashes`` must be sorted by path.
    """
    num_images, bits = len(hashes), _bits(hashes)
    total_distances = _sum_hamming_distances(
        bits, bits.sum(axis=0, dtype=np.int64), num_images
    )
    order = np.zeros(num_images, np.int32)
    min_distances = np.full(num_images, bits.shape[1], np.int32)
    scores = total_distances
    for step in range(1, min(picks, num_images) + 1):
        selected_idx = scores.argmax()
        order[selected_idx] = step
        distances = np.bitwise_count(hashes ^ hashes[selected_idx]).sum(
            axis=1, dtype=np.int32
        )
        np.minimum(min_distances, distances, out=min_distances, where=order == 0)
        scores = np.where(order == 0, min_distances, -1)
    return total_distances, order, min_distances


def _traverse_distributed(df: DataFrame, picks: int, num_words: int) -> DataFrame:
    """Traverse with one scan per step, shuffling only one candidate per folder and task."""

    def min_distance_to(selected_hashes: Column) -> Column:
        phash = F.col("phash")
        return F.array_min(
            F.transform(
                selected_hashes, lambda other: hamming_distance(phash, other, num_words)
            )
        )

    scored_df = materialize(_with_total_distance(df))
    candidates_df = scored_df.withColumn("score", F.col("total_distance"))
    selected_df = None
    for step in range(picks):
        best = F.min(F.struct(-F.col("score"), "path", "phash")).alias("best")
        best_df = candidates_df.groupBy("folder", "images").agg(best)
        selection = F.struct(
            F.lit(step).alias("step"), "best.path", "best.phash"
        ).alias("pick")
        step_df = materialize_for_reuse(best_df.select("folder", "images", selection))
        selected_df = (
            step_df if selected_df is None else selected_df.unionByName(step_df)
        )
        selections = F.sort_array(F.collect_list("pick")).alias("chosen")
        selected_by_folder_df = selected_df.groupBy("folder", "images").agg(selections)
        folder_state_df = selected_by_folder_df.select(
            "folder",
            "images",
            F.col("chosen.path").alias("paths"),
            F.col("chosen.phash").alias("hashes"),
        )
        joined_df = _join_folder_stats(scored_df.drop("images"), folder_state_df)
        unselected_df = joined_df.filter(~F.array_contains("paths", F.col("path")))
        candidates_df = unselected_df.withColumn(
            "score", min_distance_to(F.col("hashes"))
        )

    order = F.nullif(F.array_position("paths", F.col("path")), F.lit(0)).cast("int")
    earlier_hashes = F.slice("hashes", 1, F.coalesce(order - 1, F.lit(picks)))
    traversal_df = joined_df.withColumns(
        {"pick_order": order, "nearest_distance": min_distance_to(earlier_hashes)}
    )
    return traversal_df.select(*df.columns, "images", *TRAVERSAL_COLUMNS)


def _with_total_distance(df: DataFrame) -> DataFrame:
    """Add ``images`` and ``total_distance`` using bit counts partially aggregated per batch."""
    distribute_package(df.sparkSession)
    bit_counts = F.sort_array(F.collect_list(F.struct("position", "ones")))["ones"]
    folder_stats_df = (
        df.select("folder", "phash")
        .mapInArrow(_count_bits, "folder string, images bigint, ones array<bigint>")
        .select("folder", "images", F.posexplode("ones").alias("position", "ones"))
        .groupBy("folder", "position")
        .agg(F.sum("images").alias("images"), F.sum("ones").alias("ones"))
        .groupBy("folder", "images")
        .agg(bit_counts.alias("ones"))
    )
    total_distance = map_batches(
        _sum_distances_in_batches, "bigint", F.struct("phash", "ones", "images")
    )
    return (
        _join_folder_stats(df, folder_stats_df)
        .withColumn("total_distance", total_distance)
        .drop("ones")
    )


def _count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        folders = batch["folder"].dictionary_encode(null_encoding="encode")
        folder_codes = folders.indices.to_numpy()
        image_counts = np.bincount(folder_codes)
        bits = _bits(_hashes_to_words(batch["phash"])[folder_codes.argsort()])
        bit_counts = [
            group.sum(axis=0, dtype=np.int64)
            for group in np.split(bits, image_counts.cumsum()[:-1])
        ]
        yield pa.record_batch(
            {"folder": folders.dictionary, "images": image_counts, "ones": bit_counts}
        )


def _sum_distances_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for hashes, bit_counts, image_counts in (batch.flatten() for batch in batches):
        bits = _bits(_hashes_to_words(hashes))
        count_matrix = bit_counts.flatten().to_numpy().reshape(bits.shape)
        yield pa.array(
            _sum_hamming_distances(bits, count_matrix, image_counts.to_numpy()[:, None])
        )


def _sum_hamming_distances(
    bits: np.ndarray, bit_counts: np.ndarray, num_images: np.ndarray | int
) -> np.ndarray:
    return np.where(bits, num_images - bit_counts, bit_counts).sum(axis=1)


def _hashes_to_words(hashes: pa.Array) -> np.ndarray:
    return hashes.flatten().to_numpy().view(np.uint64).reshape(len(hashes), -1)


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), axis=1)


def _join_folder_stats(
    df: DataFrame, folder_stats_df: DataFrame, how: str = "inner"
) -> DataFrame:
    return join_group_stats(
        df, folder_stats_df, "folder", "images", how, MAX_BROADCAST_FOLDERS
    )
