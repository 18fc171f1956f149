"""Tests for the chart tables of the network and handcrafted feature spaces against NumPy."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from pixelgrove.operators.extraction import HandcraftedExtractor, labelled_features
from pixelgrove.operators.learners import INPUT, Forest
from pixelgrove.plans.charts import chart_feature_spaces
from pixelgrove.runtime.storage import list_entry_names, get_shared_dir
from pixelgrove.sources.trees import scan_files
from tests.support.compare import collect_by_path, records


def test_writes_both_2d_projections_and_all_feature_importances(
    spark, root, results, extractor, stored_columns
):
    forest = Forest(trees=4, max_depth=3)
    existing_entries = set(list_entry_names(spark, get_shared_dir(spark)))
    points = records(
        chart_feature_spaces(spark, root, str(results), extractor.network, forest)
    )
    new_entries = set(list_entry_names(spark, get_shared_dir(spark))) - existing_entries
    assert sum(name.startswith("forest-") for name in new_entries) == 1
    assert "bins" in stored_columns and INPUT not in stored_columns
    for name, feature_extractor in (
        ("network", extractor),
        ("handcrafted", HandcraftedExtractor()),
    ):
        rows = [row for row in points if row["extractor"] == name]
        vectors = collect_by_path(
            labelled_features(scan_files(spark, root), feature_extractor), "features"
        )
        matrix = np.array([vectors[row["path"]] for row in rows])
        train_mask = [row["split"] == "train" for row in rows]
        stds = matrix[train_mask].std(axis=0, ddof=1)
        scaled = matrix / np.where(stds > 0, stds, np.inf)
        eigenvectors = np.linalg.eigh(
            np.cov((scaled[train_mask] if name == "network" else scaled).T)
        )[1]
        actual = [[row["pca_2"], row["pca_1"]] for row in rows]
        assert len(rows) == 60
        np.testing.assert_allclose(
            np.abs(actual), np.abs(scaled @ eigenvectors[:, -2:]), atol=1e-6
        )
    importances = pq.read_table(results / "importances")["importance"].to_pylist()
    assert len(importances) == 512 and sum(importances) == pytest.approx(1)
    assert pq.read_table(results / "axis_variance").num_rows == 4


def test_forest_input_checkpoint_excludes_network_features(
    spark, root, results, extractor, monkeypatch
):
    checkpointed_columns = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        checkpointed_columns.append(set(df.columns) & {"features", "learned"})
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    forest = Forest(trees=2, max_depth=1)
    assert (
        chart_feature_spaces(
            spark, root, str(results), extractor.network, forest
        ).count()
        == 120
    )
    assert list(filter(None, checkpointed_columns)) == [
        {"features", "learned"},
        {"features"},
    ]
