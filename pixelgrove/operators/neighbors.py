"""Nearest-neighbor search over DataFrames with ``path``, ``label`` and a numeric array ``point``.

Distances are Euclidean and ties are broken by ascending path.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelgrove.functions.vectors import euclidean_distance
from pixelgrove.operators.cells import search_by_cells
from pixelgrove.operators.classes import first_of_each_class, filter_labelled
from pixelgrove.operators.scoring import search_by_scan
from pixelgrove.runtime.layout import broadcast_if_small, collect_if_small

# Default number of classes, and of neighbors per class, in a similarity report.
ANCHOR_CLASSES = 5
NUM_NEIGHBORS = 3

# Maximum number of queries to broadcast: 40 MB of doubles at 1280 dimensions.
BROADCAST_QUERIES = 4_000


def as_points(rows: DataFrame, column: str) -> DataFrame:
    """Select ``path``, ``label`` and the array ``column`` aliased as ``point``."""
    return rows.select("path", "label", F.col(column).alias("point"))


def nearest_neighbors(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    *,
    other_label: bool = False,
) -> DataFrame:
    """Find the exact ``k`` nearest candidates for each query row of ``query_id`` and ``point``.

    With ``other_label``, queries also need a ``label`` and only match candidates of other classes.
    Returns the query columns plus ``neighbor_rank``, ``neighbor_path``, ``neighbor_label`` and
    ``distance``. Small query sets are broadcast; large ones are joined to the candidates by cell.
    """
    if other_label:
        queries_df = filter_labelled(queries_df)
        candidates_df = filter_labelled(candidates_df)
    collected_queries = collect_if_small(queries_df, BROADCAST_QUERIES)
    if collected_queries is None:
        return search_by_cells(queries_df, candidates_df, k, other_label)
    return search_by_scan(
        collected_queries, queries_df.schema, candidates_df, k, other_label
    )


def nearest_to_point(points_df: DataFrame, point: Sequence[float], k: int) -> DataFrame:
    """Return ``path``, ``label`` and ``distance`` for the ``k`` rows nearest to ``point``."""
    distance = euclidean_distance("point", F.lit(np.asarray(point, np.float64)))
    return (
        points_df.select("path", "label", distance.alias("distance"))
        .orderBy("distance", "path")
        .limit(k)
    )


def class_anchors(rows: DataFrame, classes: int | None = ANCHOR_CLASSES) -> DataFrame:
    """Return the row with the lowest path for each of the first ``classes`` labels (all if None)."""
    anchors_df = first_of_each_class(rows)
    return anchors_df if classes is None else anchors_df.orderBy("label").limit(classes)


def cross_class_neighbors(
    anchors_df: DataFrame, points_df: DataFrame, k: int = NUM_NEIGHBORS
) -> DataFrame:
    """Find each anchor's ``k`` nearest neighbors from other classes."""
    queries_df = anchors_df.withColumnRenamed("path", "query_id")
    return nearest_neighbors(queries_df, points_df, k, other_label=True).select(
        F.col("label").alias("anchor_label"),
        "neighbor_rank",
        F.col("query_id").alias("anchor_path"),
        "neighbor_path",
        "neighbor_label",
        "distance",
    )


def approx_cross_class_neighbors(
    points_df: DataFrame, k: int = NUM_NEIGHBORS, recall: float = 0.97
) -> DataFrame:
    """Find each labelled row's ``k`` approximate nearest neighbors from other classes.

    ``recall`` is the target fraction of true nearest neighbors. Distances are always exact and
    results are deterministic. ``points_df`` should be read from storage or materialized.
    """
    points_df = filter_labelled(points_df)
    neighbors_df = search_by_cells(
        points_df.withColumnRenamed("path", "query_id"), points_df, k, True, recall
    )
    return neighbors_df.select(
        F.col("query_id").alias("path"),
        "neighbor_rank",
        "label",
        "neighbor_path",
        "neighbor_label",
        "distance",
    )


def attach_content(hits_df: DataFrame, files: DataFrame) -> DataFrame:
    """Join file ``content`` on ``path``, broadcasting small hit sets to avoid shuffling files."""
    joined_df = files.select("path", "content").join(
        broadcast_if_small(hits_df), "path"
    )
    return joined_df.select(*hits_df.columns, "content")
