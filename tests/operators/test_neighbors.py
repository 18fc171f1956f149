"""Tests for each nearest-neighbour search strategy against brute force, on data with many ties."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelgrove.operators import cells, neighbors
from pixelgrove.sources.tables import from_records
from tests.support import plain
from tests.support.builders import make_clustered_features, make_files_df
from tests.support.compare import assert_rows_equal, get_physical_plan, records

POINTS_SCHEMA = "path string, label string, point array<double>"


def make_skewed_points() -> list[tuple]:
    """Generate points on a small grid, where a third are identical and a third share one class."""
    rng = np.random.default_rng(5)
    grid = rng.integers(-4, 5, (300, 3)).astype(float)
    grid[::3] = 0
    labels = rng.choice(["hot", "hot", "a", "B", "b", "é"], 300).tolist()
    rows = [
        (f"p{i}", label, point.tolist())
        for i, (label, point) in enumerate(zip(labels, grid))
    ]
    return [*rows, ("far", "a", [1e4, 0.0, 0.0]), ("unlabelled", None, [0.0, 0.0, 0.0])]


def split_records_and_points(rows: list[tuple]) -> tuple[list[dict], np.ndarray]:
    return [{"path": path, "label": label} for path, label, _ in rows], np.array(
        [row[2] for row in rows]
    )


def reference_nearest_neighbors(rows: list[tuple], k: int = 3) -> list[dict]:
    metadata, points = split_records_and_points(rows)
    return [
        {"path": path, "neighbor_rank": rank, "label": label}
        | {"neighbor_path": hit[1], "neighbor_label": hit[2], "distance": hit[0]}
        for path, label, point in rows
        if label is not None
        for rank, hit in enumerate(
            plain.nearest(point, metadata, points, k, unlike=label), start=1
        )
    ]


@pytest.fixture(params=["scan", "cells"])
def either_search(request, monkeypatch):
    if request.param == "cells":
        monkeypatch.setattr(neighbors, "BROADCAST_QUERIES", 1)
        monkeypatch.setattr(cells, "TILE_ROWS", 10)


@pytest.mark.parametrize("classes", [2, None])
def test_cross_class_neighbors_of_anchors_match_brute_force(
    spark, either_search, classes
):
    rows = make_skewed_points()
    points_df = from_records(spark, rows, POINTS_SCHEMA)
    result_df = neighbors.cross_class_neighbors(
        neighbors.class_anchors(points_df, classes), points_df, k=4
    )
    assert_rows_equal(
        result_df, plain.class_neighbors(*split_records_and_points(rows), classes, k=4)
    )


def test_nearest_neighbors_accepts_unlabelled_queries(spark, either_search):
    rows = make_skewed_points()
    query_points = {7: [0.0, 0.0, 0.0], 8: [3.5, -4.0, 9.0], 9: [9e3, 0.0, 0.0]}
    queries_df = from_records(
        spark, query_points.items(), "query_id bigint, point array<double>"
    )
    expected = [
        {
            "query_id": query_id,
            "neighbor_path": path,
            "neighbor_label": label,
            "distance": distance,
            "neighbor_rank": rank,
        }
        for query_id, point in query_points.items()
        for rank, (distance, path, label) in enumerate(
            plain.nearest(point, *split_records_and_points(rows), k=5), start=1
        )
    ]
    assert_rows_equal(
        neighbors.nearest_neighbors(
            queries_df, from_records(spark, rows, POINTS_SCHEMA), 5
        ),
        expected,
    )


def test_scan_search_does_not_shuffle_candidates(spark):
    points_df = from_records(spark, make_skewed_points(), POINTS_SCHEMA)
    result_df = neighbors.cross_class_neighbors(
        neighbors.class_anchors(points_df), points_df
    )
    assert (
        "Join" not in get_physical_plan(result_df)
        and "Exchange" not in get_physical_plan(result_df).split("MapInArrow")[1]
    )


@pytest.mark.parametrize("tile_rows", [8, cells.TILE_ROWS])
def test_full_recall_is_exact(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(cells, "TILE_ROWS", tile_rows)
    rows = make_skewed_points()
    assert_rows_equal(
        neighbors.approx_cross_class_neighbors(
            from_records(spark, rows, POINTS_SCHEMA), recall=1
        ),
        reference_nearest_neighbors(rows),
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"only": 30}, {"a": 1, "b": 1}, {"nearly all": 400, "rare": 2}],
    ids=str,
)
def test_neighbor_count_is_limited_by_available_candidates(spark, monkeypatch, sizes):
    monkeypatch.setattr(cells, "LEAF_ROWS", 16)
    rows = make_clustered_features(sizes)
    result_df = neighbors.approx_cross_class_neighbors(
        from_records(spark, rows, POINTS_SCHEMA)
    )
    expected = [
        {"path": row["path"], "neighbor_rank": row["neighbor_rank"]}
        for row in reference_nearest_neighbors(rows)
    ]
    assert_rows_equal(result_df.select("path", "neighbor_rank"), expected)


def test_approx_search_meets_recall_on_unclustered_data_and_is_deterministic(
    spark, monkeypatch
):
    monkeypatch.setattr(cells, "LEAF_ROWS", 16)
    rng = np.random.default_rng(1)
    rows = [
        (f"p{i}", f"class {i % 4}", rng.normal(size=20).tolist()) for i in range(900)
    ]
    points_df = from_records(spark, rows, POINTS_SCHEMA)
    actual = records(neighbors.approx_cross_class_neighbors(points_df, recall=0.9))
    true_pairs = {
        (row["path"], row["neighbor_path"]) for row in reference_nearest_neighbors(rows)
    }
    assert len(actual) == len(true_pairs)
    assert np.mean(
        [(row["path"], row["neighbor_path"]) in true_pairs for row in actual]
    ) == pytest.approx(0.9, abs=0.03)
    assert_rows_equal(
        neighbors.approx_cross_class_neighbors(points_df.repartition(7), recall=0.9),
        actual,
    )


def test_two_level_cell_index_preserves_recall_and_prunes_candidate_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(cells, "LEAF_ROWS", 10)
    monkeypatch.setattr(cells, "FAN_OUT", 12)
    rng = np.random.default_rng(2)
    rows = [(f"p{n}", f"class {n % 4}", rng.random(3).tolist()) for n in range(1000)]
    points_df = from_records(spark, rows, POINTS_SCHEMA)
    queries_df = points_df.withColumnRenamed("path", "query_id")
    query_cells_df, candidate_cells_df = cells.assign_to_cells(
        queries_df, points_df, 3, True, recall=0.95
    )
    candidate_pairs = set(
        query_cells_df.join(candidate_cells_df, "cell")
        .select("query_id", "path")
        .collect()
    )
    assert len(candidate_pairs) < 0.08 * len(rows) ** 2
    is_recalled = [
        (row["path"], row["neighbor_path"]) in candidate_pairs
        for row in reference_nearest_neighbors(rows)
    ]
    assert np.mean(is_recalled) >= 0.93


def test_points_are_shuffled_once_per_cell_group_and_grouping_preserves_results(
    spark, monkeypatch
):
    monkeypatch.setattr(cells, "LEAF_ROWS", 8)
    rng = np.random.default_rng(3)
    rows = [
        (f"p{n}", f"class {n % 4}", rng.normal(size=10).tolist()) for n in range(240)
    ]
    points_df = from_records(spark, rows, POINTS_SCHEMA)
    assignments = cells._assign_probe_cells(
        points_df.withColumnRenamed("path", "query_id"), points_df, 3, True, 0.97
    )
    assert assignments[0].agg(F.min(F.size("cells"))).first()[0] > 5
    # Each replica of a query sent to a task produces three pairs.
    pairs = records(cells._score_block_pairs(*assignments, 3, True))
    assert len(pairs) == 3 * len(rows)
    monkeypatch.setattr(cells, "DISTRICT_VALUES", 1)
    monkeypatch.setattr(cells, "TILE_ROWS", 100)
    multi_group_pairs_df = cells._score_block_pairs(*assignments, 3, True)
    assert multi_group_pairs_df.count() > len(pairs)
    assert_rows_equal(
        cells.rank_pairs(multi_group_pairs_df, 3).drop("neighbor_rank"), pairs
    )


def test_cell_assignment_is_unchanged_when_centroids_exceed_broadcast_limit(
    spark, monkeypatch
):
    centroids = [(n % 3, n, [float(n)]) for n in range(12)]
    centroids = from_records(
        spark, centroids, "cell bigint, path bigint, point array<double>"
    )
    queries = [("low", [1.9], [0, 1]), ("high", [20.0], [2])]
    queries = from_records(
        spark, queries, "query_id string, point array<double>, cells array<bigint>"
    )
    monkeypatch.setattr(cells, "FAN_OUT", 1)
    for limit in (12, 1):
        monkeypatch.setattr(cells, "BROADCAST_VALUES", limit)
        assignments = cells._assign_child_cells(queries, centroids, 2, False).collect()
        assert {row.query_id: set(row.cells) for row in assignments} == {
            "low": {1, 3},
            "high": {8, 11},
        }


def test_nearest_to_point_matches_brute_force(spark):
    rows = make_skewed_points()
    result_df = neighbors.nearest_to_point(
        from_records(spark, rows, POINTS_SCHEMA), (1, 2, 3), 6
    )
    assert [row.path for row in result_df.collect()] == [
        hit[1] for hit in plain.nearest((1, 2, 3), *split_records_and_points(rows), 6)
    ]


def test_attach_content_joins_file_content_to_every_hit(spark, either_join):
    hits_df = from_records(
        spark, [("a", 1), ("b", 2), ("a", 3)], "path string, hit int"
    )
    joined_df = neighbors.attach_content(
        hits_df, make_files_df(spark, {"a": b"A", "b": b"B", "c": b"C"})
    )
    assert [row.content for row in joined_df.orderBy(F.col("hit")).collect()] == [
        b"A",
        b"B",
        b"A",
    ]
