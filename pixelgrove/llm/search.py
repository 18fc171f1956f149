"""Approximate nearest neighbour search by inner product over a sharded graph index.

Vectors are hash-partitioned by id into shards of bounded size, so neither clusters nor heavily
duplicated vectors cause task skew. Each shard has its own :mod:`graph`. Queries run against every
shard in blocks, and only each shard's top-k per query is shuffled. Nothing large is broadcast.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelgrove.llm.arrays import expand_ranges, to_list_array, lists_to_matrix
from pixelgrove.llm.graph import NO_NODE, Graph, GraphSettings, build_graph
from pixelgrove.llm.tables import saved
from pixelgrove.runtime.layout import (
    broadcast_if_small,
    top_n_per_group,
    target_partition_count,
)
from pixelgrove.runtime.shipping import distribute_package

NODES_SCHEMA = (
    "width int, shard long, node long, vector array<double>, vec_ids array<long>, "
    "edges array<int>, is_entry boolean"
)
HITS_SCHEMA = "query_id long, vec_id long, score double"
_QUERIES_PER_STEP = 128


@dataclass(frozen=True)
class GraphIndex:
    """Graph ``nodes`` (one per distinct vector per shard) and the ``shards`` count per width."""

    nodes: DataFrame
    shards: DataFrame


def build_index(
    vectors: DataFrame,
    shard_rows: int = 8192,
    settings: GraphSettings = GraphSettings(),
) -> GraphIndex:
    """Build an index over (``vec_id``, ``embedding``) rows in shards of about ``shard_rows``.

    Rows are skipped if the id is null, or the vector is null, empty, all zeros, or contains a null
    or non-finite value. Rows are deduplicated by id, keeping the first vector in sort order. Other
    columns are ignored. Larger shards make searches cheaper but build tasks slower.
    """
    distribute_package(vectors.sparkSession)
    valid_vectors = _usable(vectors)
    shard_counts = saved(
        _partition_counts(valid_vectors, shard_rows, "shards"), "shard-counts"
    )
    sharded = valid_vectors.join(broadcast_if_small(shard_counts), "width").withColumn(
        "shard", _hash_partition_id("shards")
    )
    partitioned = sharded.repartition(
        _num_tasks(shard_counts, F.col("shards")), "width", "shard"
    )
    nodes = partitioned.groupBy("width", "shard").applyInArrow(
        lambda t: _build_shard_graph(t, settings), NODES_SCHEMA
    )
    return GraphIndex(saved(nodes, "graph-index"), shard_counts)


def search_index(
    index: GraphIndex,
    queries: DataFrame,
    k: int = 20,
    beam: int = 128,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the approximate top ``k`` per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the double-precision inner product of the original vectors, with ties broken by
    the smaller id. Self-matches are excluded, and only vectors of equal width are compared. Queries
    are filtered and deduplicated as in :func:`build_index`. A wider ``beam`` improves recall at a
    higher cost.
    """
    return _search_shards(
        index, queries, k, block_rows, partial(_graph_candidates, max(beam, k + 1))
    )


def exact_search(
    index: GraphIndex, queries: DataFrame, k: int = 20, block_rows: int = 8192
) -> DataFrame:
    """Return the exact result that :func:`search_index` approximates, by brute force per shard."""
    return _search_shards(
        index, queries, k, block_rows, partial(_brute_force_candidates, k + 1)
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``approximate``; 1 if ``exact`` is empty."""
    hits = approximate.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(
        F.coalesce(F.avg(F.coalesce("hit", F.lit(0.0))), F.lit(1.0))
    ).first()[0]


def _usable(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    return (
        vectors.filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists(embedding, lambda v: v != 0)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(embedding).alias("vector"))
        .withColumn("width", F.size("vector"))
    )


def _partition_counts(
    df: DataFrame, rows_per_partition: int, output_col: str
) -> DataFrame:
    return df.groupBy("width").agg(
        F.ceil(F.count("*") / rows_per_partition).alias(output_col)
    )


def _hash_partition_id(count: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.col(count))


def _explode_partition_ids(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _num_tasks(counts: DataFrame, num_groups: Column) -> int:
    """Allow one task per group: these shuffles are small but CPU-heavy and must not coalesce."""
    return max(
        target_partition_count(counts.sparkSession),
        counts.agg(F.sum(num_groups)).first()[0] or 0,
    )


def _search_shards(
    index: GraphIndex, queries: DataFrame, k: int, block_rows: int, candidate_fn
):
    """Run every query block against every shard and return the global top ``k`` per query."""
    distribute_package(queries.sparkSession)
    queries = _usable(queries)
    grid = saved(
        index.shards.join(_partition_counts(queries, block_rows, "blocks"), "width"),
        "grid",
    )
    num_tasks = _num_tasks(grid, F.col("shards") * F.col("blocks"))
    grid = broadcast_if_small(grid)
    nodes = index.nodes.join(grid, "width").withColumn(
        "block", _explode_partition_ids("blocks")
    )
    query_blocks = queries.join(grid, "width").withColumn(
        "block", _hash_partition_id("blocks")
    )
    group_keys = ("width", "shard", "block")
    nodes, query_blocks = (
        df.drop("shards", "blocks")
        .repartition(num_tasks, *group_keys)
        .groupBy(*group_keys)
        for df in (
            nodes,
            query_blocks.withColumn("shard", _explode_partition_ids("shards")),
        )
    )
    hits = nodes.cogroup(query_blocks).applyInArrow(
        lambda n, q: _shard_top_k(n, q, k, candidate_fn), HITS_SCHEMA
    )
    top_k = top_n_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")


def _build_shard_graph(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    """Build one shard's graph. Duplicate vectors share a node that lists their ids in order."""
    shard = shard.sort_by("vec_id")
    vectors = lists_to_matrix(shard["vector"])
    _, first_indices, inverse = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    first_indices, row_to_node, id_counts = np.unique(
        first_indices[inverse], return_inverse=True, return_counts=True
    )
    graph = build_graph(vectors[first_indices], settings)
    nodes = np.arange(len(first_indices))
    columns = {
        name: shard[name].take(first_indices) for name in ("width", "shard", "vector")
    } | {
        "node": nodes,
        "vec_ids": to_list_array(
            shard["vec_id"].to_numpy()[row_to_node.argsort(kind="stable")], id_counts
        ),
        "edges": to_list_array(
            graph.edges.ravel(), np.full(len(nodes), settings.degree)
        ),
        "is_entry": np.isin(nodes, graph.entries),
    }
    return pa.table(columns)


def _graph_candidates(
    width: int, graph: Graph, vectors: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return graph.search(vectors, queries, width)


def _brute_force_candidates(
    width: int, _: Graph, vectors: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return np.stack(
        [np.argsort(-(vectors @ q), kind="stable")[:width].copy() for q in queries]
    )


def _shard_top_k(nodes: pa.Table, queries: pa.Table, k: int, candidate_fn) -> pa.Table:
    """Score the candidate nodes exactly and return the shard's top ``k`` rows per query."""
    column_types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    if not len(nodes) or not len(queries):
        return pa.schema(column_types).empty_table()
    nodes = nodes.sort_by("node")
    vectors = lists_to_matrix(nodes["vector"])
    query_vectors = lists_to_matrix(queries["vector"])
    graph = Graph(
        lists_to_matrix(nodes["edges"]), np.flatnonzero(nodes["is_entry"].to_numpy())
    )
    candidates = candidate_fn(graph, vectors, query_vectors)
    ids_per_node = nodes["vec_ids"].combine_chunks()
    vec_ids = ids_per_node.flatten().to_numpy()
    id_counts = ids_per_node.value_lengths().to_numpy()
    # Only a node's first k + 1 ids can reach the top k, allowing for one self-match.
    id_offsets = np.cumsum(id_counts) - id_counts
    id_counts = np.minimum(id_counts, k + 1)
    tables = []
    for start in range(0, len(query_vectors), _QUERIES_PER_STEP):
        rows, columns = np.nonzero(
            candidates[start : start + _QUERIES_PER_STEP] != NO_NODE
        )
        rows, node_ids = rows + start, candidates[rows + start, columns]
        # cumsum adds strictly left to right, so equal vectors get identical scores in every shard.
        scores = np.cumsum(query_vectors[rows] * vectors[node_ids], axis=1)[:, -1]
        hits = np.rec.fromarrays(
            [
                np.repeat(queries["vec_id"].to_numpy()[rows], id_counts[node_ids]),
                vec_ids[expand_ranges(id_offsets[node_ids], id_counts[node_ids])],
                np.repeat(scores, id_counts[node_ids]),
            ],
            names=list(column_types),
        )
        hits = hits[hits.query_id != hits.vec_id]
        hits = hits[np.lexsort((hits.vec_id, -hits.score, hits.query_id))]
        hits = hits[
            np.arange(len(hits)) - np.searchsorted(hits.query_id, hits.query_id) < k
        ]
        tables.append(pa.table({name: hits[name].copy() for name in column_types}))
    return pa.concat_tables(tables)
