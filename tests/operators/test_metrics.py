"""Test metrics against MLlib's evaluator, and ensemble voting on incomplete predictions."""

from math import nan

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from pixelgrove.operators import metrics
from pixelgrove.sources.tables import SCHEMAS, from_records
from tests.support.compare import records

PREDICTIONS_SCHEMA = "label double, prediction double"
MLLIB_METRIC_NAMES = {
    "accuracy": "accuracy",
    "weighted_precision": "weightedPrecision",
    "weighted_recall": "weightedRecall",
    "f1_score": "f1",
}


@pytest.fixture
def predictions(spark):
    cases = {
        (1, "agreed"): (0.0, {"rf": 0.0, "lr": 0.0, "dt": 0.0}),
        (1, "outvoted"): (2.0, {"rf": 1.0, "lr": 2.0, "dt": 2.0}),
        (1, "all differ"): (None, {"rf": 3.0, "lr": 1.0, "dt": 2.0}),
        (1, "no tree"): (1.0, {"rf": 1.0, "lr": 1.0, "DT": 1.0}),
        (1, "not a number"): (1.0, {"rf": nan, "lr": 1.0, "dt": 1.0}),
        (2, "no tree"): (1.0, {"dt": 1.0}),
    }
    rows = [
        (path, run_id, model, label, prediction)
        for (run_id, path), (label, model_predictions) in cases.items()
        for model, prediction in model_predictions.items()
    ]
    return from_records(spark, rows + rows[:4], SCHEMAS["model_predictions"])


def test_metrics_match_mllib_with_classes_missing_from_labels_or_predictions(spark):
    rng = np.random.default_rng(2)
    pairs = zip(rng.integers(0, 5, 300).tolist(), rng.integers(1, 7, 300).tolist())
    df = from_records(spark, pairs, PREDICTIONS_SCHEMA)
    scores = metrics.classification_metrics(df, "label", "prediction").first()
    for metric_name, mllib_name in MLLIB_METRIC_NAMES.items():
        assert scores[metric_name] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=mllib_name).evaluate(df)
        )


def test_metrics_match_hand_computed_values(spark):
    df = from_records(
        spark, [(0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 1)], PREDICTIONS_SCHEMA
    )
    scores = metrics.classification_metrics(df, "label", "prediction").first()
    assert tuple(scores) == pytest.approx((6, 0.5, 4 / 9, 0.5, 7 / 15))
    never_predicted_df = metrics.per_class_metrics(df, "label", "prediction").filter(
        "class_index = 2"
    )
    assert tuple(never_predicted_df.first()) == (2, 1, 0, 0, 0, 0, 0)


def test_empty_input_returns_null_metrics(spark):
    scores_df = metrics.classification_metrics(
        from_records(spark, [], PREDICTIONS_SCHEMA), "label", "prediction"
    )
    assert tuple(scores_df.first()) == (0, None, None, None, None)


def test_ensemble_vote_requires_all_three_predictions(predictions):
    actual = {
        row["path"]: (row["label_index"], row["prediction"])
        for row in records(metrics.ensemble_vote(predictions))
    }
    assert actual == {"agreed": (0, 0), "outvoted": (2, 2), "all differ": (None, 3)}


def test_predictions_are_inner_joined_on_path(spark):
    rf_df = from_records(
        spark, [("a", 1, 7), ("b", 2, 8)], "path string, prediction int, label int"
    )
    lr_df = from_records(
        spark, [("b", 3, 0), ("c", 4, 0)], "path string, prediction int, label int"
    )
    joined_df = metrics.join_predictions({"rf": rf_df, "lr": lr_df})
    assert records(joined_df) == [{"path": "b", "rf_pred": 2, "label": 8, "lr_pred": 3}]


def test_score_runs_keeps_runs_without_forest_predictions(spark, predictions):
    scored_df = metrics.score_runs(
        from_records(spark, [(1,), (2,), (3,)], "run_id bigint"), predictions
    )
    rows = (
        scored_df.select("run_id", "test_samples", "accuracy", "ensemble_accuracy")
        .orderBy("run_id")
        .collect()
    )
    assert list(map(tuple, rows)) == [
        (1, 3, 2 / 3, 1.0),
        (2, 0, None, None),
        (3, 0, None, None),
    ]


def test_misclassified_images_match_hand_computed_values(spark):
    runs = [
        {"run_id": 1, "classes": ["a", "b", "c"]},
        (2, ["c", None, "a"]),
        {"run_id": 3},
    ]
    rows = [
        *[("x", 1, "rf", 0, 2)] * 2,
        ("x", 1, "lr", 0, 1),
        ("x", 2, "rf", 2, 2),
        ("y", 1, "rf", 1, 1),
        *(
            ("z", 2, f"m{n}", 0, index)
            for n, index in enumerate([1, 3, -1, 0.5, nan, None])
        ),
        ("z", 3, "rf", 0, 1),
        ("z", 4, "rf", 0, 1),
    ]
    predictions_df = from_records(spark, rows, SCHEMAS["model_predictions"])
    actual = metrics.misclassified_images(predictions_df, runs).collect()
    assert actual == [("x", "a", 2, 3, 2, 2 / 3, "b", 1)]
