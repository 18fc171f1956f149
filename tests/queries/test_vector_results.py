"""Tests for PCA and neighbor search on the sample tables, against brute-force NumPy references."""

from collections import defaultdict

import numpy as np
import pytest

from pixelgrove.queries import neighbors, reduction
from tests.support import plain, samples
from tests.support.compare import (
    assert_rows_equal,
    collect_by_path,
    records,
    read_table_records,
)


@pytest.fixture(scope="module")
def rows(tables):
    return samples.load_usable_features(tables)[0]


@pytest.fixture(scope="module")
def points(tables):
    return samples.components(tables)[0]


@pytest.fixture(scope="module")
def shares(tables):
    return samples.components(tables)[1]


@pytest.mark.parametrize(
    "query", [reduction.pca_project, reduction.export_components_csv]
)
def test_pca_components_match_reference(spark, tables, rows, points, query):
    expected = [row | {"components": point} for row, point in zip(rows, points)]
    assert_rows_equal(query(spark, tables), expected, atol=1e-8)


def test_explained_variance_matches_reference(spark, tables, shares):
    expected = [
        {"component": i + 1, "ratio": shares[i], "cumulative": shares[: i + 1].sum()}
        for i in range(100)
    ]
    assert_rows_equal(reduction.explained_variance(spark, tables), expected, atol=1e-12)


def test_component_counts_for_variance_thresholds(spark, tables, shares):
    needed = {
        percent: int((shares.cumsum() < percent / 100).sum()) + 1
        for percent in (95, 99)
    }
    expected = [
        {
            "threshold_percent": percent,
            "components_needed": count,
            "within_configured": count if count <= 100 else None,
        }
        for percent, count in needed.items()
    ]
    assert_rows_equal(reduction.components_for_threshold(spark, tables), expected)


def test_2d_projection_uses_pca_fitted_on_all_rows(spark, tables, rows, points):
    result_df = reduction.projection_2d(spark, tables)
    sampled = collect_by_path(result_df, "label")
    assert (
        len(sampled) == len(rows) if len(rows) <= 1000 else 870 <= len(sampled) <= 1130
    )
    expected = [
        row | {"pca_1": point[0], "pca_2": point[1]}
        for row, point in zip(rows, points)
        if row["path"] in sampled
    ]
    assert_rows_equal(result_df, expected, atol=1e-8)


def test_cross_class_neighbors_match_brute_force_in_2d(spark, tables, rows, points):
    expected = plain.class_neighbors(rows, points[:, :2], classes=5, k=3)
    assert_rows_equal(
        neighbors.cross_class_neighbors(spark, tables), expected, atol=1e-8
    )


def test_approximate_neighbors_have_high_recall(spark, tables, rows, points):
    hits_by_path = defaultdict(dict)
    row_index = {row["path"]: i for i, row in enumerate(rows)}
    for hit in records(neighbors.approx_lookalikes_every_image(spark, tables)):
        hits_by_path[hit["path"]][hit["neighbor_rank"]] = hit
    labels = np.array([row["label"] for row in rows], object)
    true_positives = 0
    for row, point in zip(rows, points):
        hits = [hits_by_path[row["path"]][rank] for rank in (1, 2, 3)]
        hit_indices = [row_index[hit["neighbor_path"]] for hit in hits]
        distances = np.where(
            labels == row["label"], np.inf, np.linalg.norm(points - point, axis=1)
        )
        assert len(set(hit_indices)) == len(hits_by_path[row["path"]]) == 3
        assert [hit["neighbor_label"] for hit in hits] == list(labels[hit_indices])
        assert [hit["distance"] for hit in hits] == pytest.approx(
            sorted(distances[hit_indices]), abs=1e-8
        )
        true_positives += (distances[hit_indices] <= np.sort(distances)[2] + 1e-9).sum()
    assert true_positives / (3 * len(rows)) >= 0.94


def test_gallery_returns_anchors_and_neighbors_with_content(spark, tables):
    vectors = {
        path: vector
        for path, vector in samples.embeddings(tables).items()
        if "/" in path
    }
    images = [{"path": path, "label": plain.get_label(path)} for path in vectors]
    coords, _ = plain.principal_components(np.array(list(vectors.values())), 2)
    contents = {
        row["path"]: row["content"] for row in read_table_records(tables, "image_files")
    }
    cols = (
        "anchor_path",
        "neighbor_rank",
        "anchor_label",
        "path",
        "label",
        "distance",
        "content",
    )
    gallery_rows = set()
    for label, rank, anchor, *hit in map(
        dict.values, plain.class_neighbors(images, coords, 5, 3)
    ):
        gallery_rows.add((anchor, 0, label, anchor, label, 0.0, contents[anchor]))
        gallery_rows.add((anchor, rank, label, *hit, contents[hit[0]]))
    expected = [dict(zip(cols, row)) for row in gallery_rows]
    assert_rows_equal(neighbors.lookalike_gallery(spark, tables), expected, atol=3e-5)
