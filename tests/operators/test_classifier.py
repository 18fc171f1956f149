"""Test classifier training, prediction and persistence on small, well-separated classes."""

from dataclasses import replace
from math import nan

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from pixelgrove.operators import learners
from pixelgrove.operators.classifier import (
    PREDICTION,
    ImageClassifier,
    evaluate_holdout,
    fit_pipeline,
    top_feature_importances,
)
from pixelgrove.operators.learners import INPUT, Forest, Logistic, Tree
from pixelgrove.operators.sampling import is_training, train_test_split
from tests.support.builders import make_clustered_features, make_features_df
from tests.support.compare import collect_by_path, records

ROWS = make_clustered_features({"plum": 90, "fig": 40, "": 20})
FOREST = Forest(trees=11, max_depth=4)
LOGISTIC = Logistic(max_iterations=15)


@pytest.fixture(scope="module")
def table(spark):
    return make_features_df(spark, ROWS)


@pytest.fixture(scope="module")
def voted(table):
    return evaluate_holdout(
        train_test_split(table), [FOREST, LOGISTIC, Tree()], components=4
    )


def test_metrics_are_computed_on_test_split(voted):
    test_rows = [row for row in records(voted.predictions) if row["split"] == "test"]
    for column in ("rf_label", "lr_label", "dt_label", PREDICTION):
        accuracy = np.mean([row[column] == row["label"] for row in test_rows])
        assert voted.scores[column]["accuracy"] == accuracy >= 0.95


def test_forest_trees_are_distinct(table):
    # With random labels, two trees can only match if they were trained on the same random samples.
    random_labels_df = table.withColumn(
        "label", F.pmod(F.hash("path"), 3).cast("string")
    )
    forest = fit_pipeline(random_labels_df, [FOREST]).forest
    assert (
        forest.getNumTrees == len(forest.treeWeights) == 11
        and forest.getMaxDepth() == 4
    )
    assert len({tree.toDebugString.split("\n", 1)[1] for tree in forest.trees}) == 11


def test_forest_is_independent_of_core_count(table, monkeypatch, with_setting):
    random_labels_df = table.withColumn(
        "label", F.pmod(F.hash("path"), 3).cast("string")
    )
    results = []
    for cores in (4, 16):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        with_setting("spark.sql.shuffle.partitions", cores)
        model = fit_pipeline(random_labels_df.repartition(cores), [FOREST])
        predictions = collect_by_path(model.predict(table), PREDICTION)
        results.append((model.forest.featureImportances, predictions))
    assert results[0] == results[1] and model.forest.getSeed() == 42


def test_forest_trains_on_capped_sample_but_scores_all_rows(table, voted):
    training_set = learners.TrainingSet(
        voted.prepared.select("path", INPUT), values=600
    )
    sampled_rows = training_set.at_most(30, seed=42).rows.collect()
    assert (
        len(sampled_rows) == 30
        and training_set.at_most(len(ROWS), seed=42) is training_set
    )
    holdout = evaluate_holdout(
        train_test_split(table), [replace(FOREST, max_training_rows=1)], 4
    )
    assert holdout.classifier.forest.totalNumNodes == FOREST.trees
    assert len(collect_by_path(holdout.predictions.dropna(), PREDICTION)) == len(ROWS)


def test_importances_sum_to_one(spark, voted):
    importances = records(top_feature_importances(spark, voted.classifier.forest))
    assert sum(row["importance"] for row in importances) == pytest.approx(1)
    # Three class centroids span a plane, so the first two principal components are informative.
    assert {row["name"] for row in importances[:2]} == {"PCA_0", "PCA_1"}
    assert importances[1]["importance"] > 3 * importances[2]["importance"]


def test_fitted_stages_are_independent_of_test_rows_and_partitioning(table, voted):
    split_df = train_test_split(table).repartition(7)
    relabelled_df = split_df.withColumn(
        "label", F.when(is_training(), F.col("label")).otherwise("unseen")
    )
    outlier_df = make_features_df(
        table.sparkSession, [("outlier", "fig", [1e6] * 12)]
    ).withColumn("split", F.lit("test"))
    holdout = evaluate_holdout(
        relabelled_df.unionByName(outlier_df), [FOREST], components=4
    )
    np.testing.assert_allclose(
        holdout.classifier.reduction.loadings,
        voted.classifier.reduction.loadings,
        atol=1e-12,
    )
    assert (
        holdout.classifier.forest.featureImportances
        == voted.classifier.forest.featureImportances
    )
    assert (
        collect_by_path(voted.predictions, "rf_label").items()
        <= collect_by_path(holdout.predictions, "rf_label").items()
    )
    assert holdout.classifier.labels == ["plum", "fig", ""]


def test_pca_can_be_fitted_on_all_rows(table, voted):
    holdout = evaluate_holdout(
        train_test_split(table), [Tree()], components=4, reduce_on_all=True
    )
    assert (
        voted.classifier.reduction.rows < holdout.classifier.reduction.rows == len(ROWS)
    )


def test_forest_trains_across_partitions_on_large_input(table, monkeypatch):
    monkeypatch.setattr(learners, "MAX_VALUES_PER_TASK", 100)
    holdout = evaluate_holdout(train_test_split(table), [FOREST], components=4)
    assert holdout.prepared.rdd.getNumPartitions() > 4
    assert holdout.scores[PREDICTION]["accuracy"] >= 0.95


def test_rebalancing_improves_minority_class_recall(spark):
    overlapping_rows = [(f"common/{n}", "common", [n % 10]) for n in range(200)] + [
        (f"rare/{n}", "rare", [9]) for n in range(8)
    ]
    split_df = train_test_split(make_features_df(spark, overlapping_rows))
    for rebalance, expected in ((False, "common"), (True, "rare")):
        holdout = evaluate_holdout(
            split_df, [LOGISTIC], components=None, rebalance=rebalance
        )
        assert collect_by_path(holdout.predictions, PREDICTION)["rare/0"] == expected


def test_balanced_class_weights_handle_extreme_imbalance(spark):
    rows = make_clustered_features({"common": 6000, "rare": 1}, width=100)
    train_df = make_features_df(spark, rows).withColumn("split", F.lit("train"))
    holdout = evaluate_holdout(train_df, [LOGISTIC], components=None, rebalance=True)
    assert holdout.classifier.pipeline.stages[-2].summary.objectiveHistory[
        0
    ] == pytest.approx(np.log(2))
    assert collect_by_path(holdout.predictions, PREDICTION) == {
        path: label for path, label, _ in rows
    }


@pytest.mark.parametrize("components", [None, 3])
def test_saved_model_scores_unlabelled_data(spark, table, tmp_path, components):
    fit_pipeline(table, [FOREST], components).save(str(tmp_path / "model"))
    edge_cases = [
        ("null", None, None),
        ("zero", None, [0] * 12),
        ("short", None, [1]),
        ("nan", None, [nan] * 12),
    ]
    unlabelled_df = make_features_df(spark, ROWS + edge_cases).drop("label")
    scored_df = ImageClassifier.load(str(tmp_path / "model")).predict(unlabelled_df)
    assert scored_df.columns == ["path", "features", PREDICTION]
    assert collect_by_path(scored_df, "features")["null"] is None
    predictions = collect_by_path(scored_df, PREDICTION)
    assert all(predictions[path] == label for path, label, _ in ROWS)
    assert predictions["short"] is predictions["nan"] is None
    assert predictions["null"] == predictions["zero"] is not None


def test_fits_on_single_training_row(table):
    train_df = table.limit(1).withColumn("split", F.lit("train"))
    holdout = evaluate_holdout(train_df, [FOREST, LOGISTIC, Tree()], components=4)
    assert collect_by_path(holdout.predictions, PREDICTION) == {"plum/0": "plum"}
    assert holdout.scores[PREDICTION]["accuracy"] is None


def test_empty_training_set_produces_no_model(table):
    holdout = evaluate_holdout(
        table.limit(1).withColumn("split", F.lit("test")), [FOREST]
    )
    assert holdout.classifier is None and collect_by_path(
        holdout.predictions, PREDICTION
    ) == {"plum/0": None}
    with pytest.raises(ValueError, match="no labelled rows"):
        fit_pipeline(table.limit(0), [FOREST])


def test_ensemble_forest_trains_all_trees_in_one_pass_per_level(voted):
    nodes_df = voted.classifier.forest.nodes
    assert nodes_df.select("tree").distinct().count() == FOREST.trees
    assert len(nodes_df.inputFiles()) <= FOREST.max_depth


def test_forest_materializes_bins_instead_of_scaled_features(table, stored_columns):
    predictions = collect_by_path(
        fit_pipeline(table, [FOREST]).predict(table), PREDICTION
    )
    assert predictions == {path: label for path, label, _ in ROWS}
    assert "bins" in stored_columns and INPUT not in stored_columns


def test_seeded_tree_materializes_scaled_features_for_deterministic_order(
    table, stored_columns
):
    fit_pipeline(table, [Tree()])
    assert INPUT in stored_columns
