"""Distributed connected components for graphs that need not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelgrove.llm.tables import saved, with_group_minimum


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the bigint columns ``node`` and ``other``, in any order and with duplicates
    allowed. The large-star and small-star steps of Kiveris et al. (2014) alternate until every
    component is a star. The number of iterations grows logarithmically with component size, and
    the edge count never increases.
    """
    edges = saved(_canonicalize_edges(edges, "node", "other"), "links")
    while not _is_star_forest(edges):
        edges = saved(_small_star(saved(_large_star(edges), "links")), "links")
    return edges.withColumnRenamed("other", "root")


def _canonicalize_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Direct each edge from its larger to its smaller node, and drop self-loops and duplicates."""
    edges = df.select(F.greatest(src_col, dst_col), F.least(src_col, dst_col)).toDF(
        "node", "other"
    )
    return edges.filter(F.col("node") != F.col("other")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    larger_neighbours = with_group_minimum(
        symmetric_edges, "node", "other", "lowest"
    ).filter("other > node")
    return _canonicalize_edges(
        larger_neighbours.withColumn("lowest", F.least("lowest", "node")),
        "other",
        "lowest",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_minimum(edges, "node", "other", "lowest")
    new_src = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return _canonicalize_edges(
        edges_with_min.withColumn("moved", new_src), "moved", "lowest"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select("node", F.lit(1).alias("down")).union(
        edges.select("other", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("down").alias("down"), F.count("*").alias("degree")
    )
    return degrees.filter("down = 1 AND degree > 1").count() == 0
