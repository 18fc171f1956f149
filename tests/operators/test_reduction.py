"""Tests for vector moments, feature scaling and PCA against NumPy and MLlib."""

import time

import numpy as np
import pytest
from pyspark.ml.feature import PCA

from pixelgrove.functions.vectors import to_array
from pixelgrove.operators import moments, reduction
from pixelgrove.operators.learners import run_in_parallel
from pixelgrove.operators.reduction import PrincipalComponents, PrincipalComponentsModel
from pixelgrove.operators.scaling import dimension_stats, fit_scaler, scale_features
from pixelgrove.sources.tables import from_records
from tests.support import plain
from tests.support.builders import make_features_df
from tests.support.compare import collect_by_path, records

RNG = np.random.default_rng(3)
MATRIX = np.float32(RNG.normal(size=(200, 8)) @ RNG.normal(size=(8, 8)) + 5).astype(
    float
)
MATRIX[:, 3] = np.float32(0.1)


def matrix_to_df(spark, matrix):
    rows = [(f"{i:04}", "label", list(vector)) for i, vector in enumerate(matrix)]
    return make_features_df(spark, rows)


def collect_matrix(df, column: str) -> np.ndarray:
    return np.array(
        [vector for _, vector in sorted(collect_by_path(df, column).items())]
    )


def test_tree_aggregation_merges_partial_moments(spark, monkeypatch):
    monkeypatch.setattr(moments, "FAN_IN", 3)
    actual = moments.vector_moments(
        matrix_to_df(spark, MATRIX[:9]).repartition(14, "path"), "features"
    )
    assert actual.count == 9
    np.testing.assert_allclose(actual.mean, MATRIX[:9].mean(axis=0))
    np.testing.assert_allclose(actual.covariance, np.cov(MATRIX[:9].T), atol=1e-12)


@pytest.mark.parametrize("partitions", [1, 8, 20])
def test_only_merged_moments_are_collected_to_driver(
    spark, fetched_matrices, partitions
):
    df = matrix_to_df(spark, MATRIX).repartition(partitions, "path")
    actual = moments.vector_moments(df, "features")
    assert fetched_matrices == [1] and actual.count == len(MATRIX)
    np.testing.assert_allclose(actual.covariance, np.cov(MATRIX.T), atol=1e-12)


def test_variance_is_numerically_stable_with_large_mean(spark):
    rows = [([1e9 + offset, 0.1],) for offset in range(7)]
    actual = moments.vector_moments(
        from_records(spark, rows, "vector array<double>"), "vector"
    )
    np.testing.assert_allclose(
        actual.covariance, [[np.var(range(7), ddof=1), 0], [0, 0]], rtol=1e-6
    )


def test_scaling_centres_only_when_enabled_and_handles_zero_variance(spark):
    df = matrix_to_df(spark, MATRIX)
    np.testing.assert_allclose(
        collect_matrix(scale_features(df), "scaled"), plain.scale(MATRIX)
    )
    centred = collect_matrix(
        scale_features(df, with_std=False, with_mean=True), "scaled"
    )
    np.testing.assert_allclose(centred, MATRIX - MATRIX.mean(axis=0), atol=1e-12)


def test_constant_dimensions_have_exactly_zero_std(spark):
    constant_df = matrix_to_df(spark, np.tile(RNG.random(50), (343, 1))).repartition(7)
    assert {row["std_value"] for row in records(dimension_stats(constant_df))} == {0}


@pytest.mark.parametrize("rows", [0, 1])
def test_handles_empty_and_single_row_input(spark, rows):
    df = matrix_to_df(spark, MATRIX[:rows])
    assert collect_matrix(scale_features(df), "scaled").tolist() == [[0] * 8] * rows
    assert reduction.pca_project(df, 3).count() == 0
    model = PrincipalComponents(3).fit(df)
    variance_df = reduction.explained_variance(spark, model)
    assert variance_df.count() == 0
    assert list(
        map(tuple, reduction.components_for_threshold(variance_df).collect())
    ) == [
        (95, None, None),
        (99, None, None),
    ]
    assert reduction.projection_2d(df, model).count() == rows


def test_pca_matches_svd(spark):
    expected_points, expected_ratios = plain.principal_components(MATRIX, 5)
    df = matrix_to_df(spark, MATRIX)
    model = PrincipalComponents(5).fit(df)
    np.testing.assert_allclose(
        collect_matrix(model.transform(df), "components"), expected_points, atol=1e-10
    )
    np.testing.assert_allclose(model.shares, expected_ratios, atol=1e-12)


def test_pca_matches_mllib_up_to_sign(spark):
    df = matrix_to_df(spark, MATRIX)
    scaled_df = fit_scaler(df, "scaled").transform(df)
    projected_df = (
        PCA(k=5, inputCol="scaled", outputCol="vector")
        .fit(scaled_df)
        .transform(scaled_df)
    )
    expected = collect_matrix(
        projected_df.withColumn("components", to_array("vector")), "components"
    )
    actual = collect_matrix(reduction.pca_project(df, 5), "components")
    np.testing.assert_allclose(
        actual, expected * np.sign(actual[0] * expected[0]), atol=1e-9
    )


def test_unscaled_pca_matches_known_values(spark):
    df = matrix_to_df(
        spark, np.array([[1, 2, 3, 4, 5], [5, 4, 3, 2, 1], [2, 3, 4, 5, 6]]) / 10
    )
    model = PrincipalComponents(100, scale=False).fit(df)
    assert model.shares == pytest.approx([0.919435, 0.080565, 0, 0, 0], abs=1e-6)
    points = np.abs(collect_matrix(model.transform(df), "components"))
    expected = [[0.438425, 0.598150], [0.182408, 0.718837], [0.481095, 0.817648]]
    np.testing.assert_allclose(points, np.pad(expected, ((0, 0), (0, 3))), atol=1e-6)


def test_duplicate_vectors_have_bitwise_identical_projections(spark):
    matrix = RNG.random((500, 300))
    matrix[::3] = matrix[0]
    points = collect_matrix(
        reduction.pca_project(matrix_to_df(spark, matrix).repartition(7)), "components"
    )
    assert len(np.unique(points[::3], axis=0)) == 1


def test_model_save_load_round_trip(spark, tmp_path):
    df = matrix_to_df(spark, MATRIX)
    model = PrincipalComponents(3, outputCol="reduced").fit(df)
    model.save(str(tmp_path / "model"))
    loaded = PrincipalComponentsModel.load(str(tmp_path / "model"))
    assert (loaded.rows, loaded.shares) == (200, model.shares)
    assert collect_by_path(loaded.transform(df), "reduced") == collect_by_path(
        model.transform(df), "reduced"
    )


def test_unreachable_variance_threshold_returns_null(spark):
    ratios_df = from_records(
        spark, [(3, 0.125), (1, 0.5), (2, 0.25)], "component int, ratio double"
    )
    component_counts_df = reduction.components_for_threshold(
        reduction.cumulative_variance(ratios_df), (50, 80, 99), configured=2
    )
    assert [tuple(row.values()) for row in records(component_counts_df)] == [
        (50, 1, 1),
        (80, 3, None),
        (99, None, None),
    ]


def test_concurrent_fits_decompose_one_matrix_at_a_time(spark, monkeypatch):
    df = matrix_to_df(spark, MATRIX)
    original_ranked_axes = reduction._ranked_axes
    active_calls = []
    concurrency = []

    def slow_ranked_axes(covariance, count):
        active_calls.append(count)
        time.sleep(1)
        concurrency.append(len(active_calls))
        active_calls.remove(count)
        return original_ranked_axes(covariance, count)

    monkeypatch.setattr(reduction, "_ranked_axes", slow_ranked_axes)
    models = run_in_parallel(
        spark, lambda count: PrincipalComponents(count).fit(df), [1, 2, 3]
    )
    assert concurrency == [1, 1, 1] and [model.count for model in models] == [1, 2, 3]


@pytest.mark.parametrize("partitions", [1, 20])
def test_wide_matrix_is_decomposed_on_executor(spark, fetched_matrices, partitions):
    matrix = np.float32(np.random.default_rng(5).normal(size=(40, 300))).astype(float)
    expected_points, expected_ratios = plain.principal_components(matrix, 5)
    df = matrix_to_df(spark, matrix)
    model = PrincipalComponents(5).fit(df.repartition(partitions, "path"))
    assert fetched_matrices == [] and model.rows == 40
    np.testing.assert_allclose(
        collect_matrix(model.transform(df), "components"), expected_points, atol=1e-10
    )
    np.testing.assert_allclose(
        model.shares,
        np.pad(expected_ratios, (0, 300 - len(expected_ratios))),
        atol=1e-12,
    )
