"""Test graph-based nearest neighbour search against brute force."""

import numpy as np
import pytest

from pixelgrove.llm.graph import NO_NODE, GraphSettings, build_graph, robust_prune
from pixelgrove.llm.search import build_index, exact_search, recall, search_index
from tests.llm.support import corpus

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def reference_top_k(vectors: dict, query_ids: list[int], k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        query_vector = np.array(vectors[query_id], float)
        candidates = {
            n: v
            for n, v in vectors.items()
            if n != query_id and len(v) == len(query_vector)
        }
        scores = sorted(
            (-np.cumsum(query_vector * vector)[-1], n)
            for n, vector in candidates.items()
        )
        rows += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(scores[:k], start=1)
        ]
    return sorted(rows)


def test_pruning_keeps_diverse_edges_and_relaxes_with_alpha():
    points = np.array([[0, 0], [1, 0], [2, 0], [-3, 0], [20, 0]], np.float32)
    node = np.array([0])
    candidates = np.array([[4, 2, NO_NODE, 3, 1]])
    for alpha, expected in [(1.0, [1, 3]), (1.2, [1, 3, 4]), (2.5, [1, 3, 2, 4])]:
        edges = robust_prune(
            points, node, candidates, GraphSettings(degree=4, alpha=alpha)
        )[0]
        assert edges[edges != NO_NODE].tolist() == expected


@pytest.mark.parametrize("shape", ["uneven lengths", "one dense cluster"])
def test_graph_recall_on_skewed_distributions(shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2100, 32))
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 0.7, (2100, 1))
    else:
        vectors[1400:] = vectors[-1] + 0.05 * vectors[1400:]
    queries, vectors = vectors[:100], vectors[100:]
    graph = build_graph(vectors, GraphSettings())
    assert (
        graph.edges.shape == (2000, 32)
        and not (graph.edges == np.arange(2000)[:, None]).any()
    )
    approximate = graph.search(vectors, queries, 128)
    exact = np.argsort(-queries @ vectors.T)[:, :20]
    assert (
        np.mean([np.isin(top_k, beam) for top_k, beam in zip(exact, approximate)])
        >= 0.9
    )


def test_search_across_shards_and_blocks_with_duplicate_vectors(spark):
    embeddings = np.random.default_rng(2).normal(size=(1500, 16)).astype(np.float32)
    embeddings[::3] = embeddings[0]
    vectors = dict(enumerate(embeddings.tolist()))
    query_ids = list(range(0, 1500, 50))
    df = corpus(spark, list(vectors.items()), VECTORS_SCHEMA)
    index = build_index(df, shard_rows=500)
    queries_df = df.filter("vec_id % 50 = 0")
    assert sorted(n for row in index.nodes.collect() for n in row.vec_ids) == list(
        vectors
    )

    exact_df = exact_search(index, queries_df, k=10, block_rows=12)
    assert sorted(map(tuple, exact_df.collect())) == reference_top_k(
        vectors, query_ids, 10
    )
    assert (
        recall(search_index(index, queries_df, k=10, beam=32, block_rows=12), exact_df)
        >= 0.95
    )


def test_search_skips_invalid_vectors_and_returns_all_when_fewer_than_k(spark):
    valid_vectors = {
        1: [1, 0],
        2: [1, 0],
        3: [-2, 1],
        4: [0.5, 0],
        5: [1, 1, 1],
        6: [0, 0, 2],
        7: [3],
    }
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, start=10),
        (None, [9, 9]),
        (1, [1, 0]),
        (4, [7, 7]),
    ]
    df = corpus(spark, rows, VECTORS_SCHEMA)
    actual = search_index(build_index(df), df).collect()
    assert sorted(map(tuple, actual)) == reference_top_k(
        valid_vectors, list(valid_vectors), 20
    )


def test_empty_index_or_no_queries(spark):
    df = corpus(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert search_index(build_index(df.limit(0)), df).isEmpty()
    assert search_index(build_index(df), df.limit(0)).isEmpty()
