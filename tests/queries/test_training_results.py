"""Tests for the held-out accuracy of classifiers with default settings on the sample tables."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from pixelgrove.queries import classes, training
from tests.support import plain, samples
from tests.support.compare import collect_by_path, records, read_table_records


def held_out_accuracy(rows: list[dict], column: str = "predicted_label") -> float:
    assert {row[column] for row in rows} <= {
        row["label"] for row in rows if row["split"] == "train"
    }
    return np.mean(
        [row[column] == row["label"] for row in rows if row["split"] == "test"]
    )


@pytest.fixture(scope="module")
def predictions_of(spark, tables):
    """Return a query runner that asserts each valid row appears once, in its default split."""
    splits = collect_by_path(classes.train_test_split(spark, tables), "split")
    expected = [
        (row["path"], row["label"], splits[row["path"]])
        for row in samples.load_usable_features(tables)[0]
    ]

    def run_query(query, *args) -> list[dict]:
        rows = records(query(spark, tables, *args))
        assert sorted(
            (row["path"], row["label"], row["split"]) for row in rows
        ) == sorted(expected)
        return rows

    return run_query


@pytest.mark.parametrize(
    "query, floor",
    [
        (training.train_random_forest, 0.8),
        (training.train_logistic, 0.8),
        (training.train_decision_tree, 0.35),
    ],
)
def test_classifier_meets_minimum_accuracy(predictions_of, tmp_path, query, floor):
    accuracy = held_out_accuracy(predictions_of(query, str(tmp_path)))
    (scores,) = pq.read_table(tmp_path / "scores").to_pylist()
    assert scores["accuracy"] == scores["weighted_recall"] == accuracy >= floor


def test_train_test_split_writes_counts(spark, tables, tmp_path):
    split_df = classes.train_test_split(spark, tables, str(tmp_path))
    split_sizes = Counter(collect_by_path(split_df, "split").values())
    (counts,) = pq.read_table(tmp_path / "counts").to_pylist()
    assert (counts["train_samples"], counts["test_samples"]) == (
        split_sizes["train"],
        split_sizes["test"],
    )


def test_saved_model_meets_top_k_accuracy_on_uploads(spark, tables):
    training_labels = set(
        map(plain.get_label, samples.load_readable_images(tables))
    ) - {None}
    predictions = records(training.score_with_saved_model(spark, tables))
    eval_rows = [
        row
        for row in predictions
        if row["guess_rank"] and plain.get_label(row["path"]) in training_labels
    ]
    correct_rows = [
        row
        for row in eval_rows
        if row["predicted_label"] == plain.get_label(row["path"])
    ]
    correct_by_rank = Counter(row["guess_rank"] for row in correct_rows)
    assert (
        correct_by_rank[1] >= 0.65 * len(eval_rows) / 3
        and correct_by_rank.total() >= 0.85 * len(eval_rows) / 3
    )


def test_ensemble_uses_majority_vote_and_meets_minimum_accuracy(predictions_of):
    rows = predictions_of(training.ensemble_classify)
    for row in rows:
        votes = Counter([row["rf_label"], row["lr_label"], row["dt_label"]])
        assert row["predicted_label"] == votes.most_common(1)[0][0]
    min_accuracies = {
        "rf_label": 0.8,
        "lr_label": 0.8,
        "dt_label": 0.35,
        "predicted_label": 0.8,
    }
    for column, min_accuracy in min_accuracies.items():
        assert held_out_accuracy(rows, column) >= min_accuracy


def test_rebalanced_training(predictions_of):
    rows = predictions_of(training.train_on_rebalanced)
    copies_by_label = defaultdict(list)
    for row in rows:
        assert (row["copies"] == 0) == (row["split"] == "test")
        if row["copies"]:
            copies_by_label[row["label"]].append(row["copies"])
    assert {sum(counts) for counts in copies_by_label.values()} == {
        max(map(len, copies_by_label.values()))
    }
    assert all(max(counts) - min(counts) <= 1 for counts in copies_by_label.values())
    assert held_out_accuracy(rows) >= 0.8


def test_leading_components_dominate_feature_importances(spark, tables):
    rows = records(training.top_feature_importances(spark, tables))
    importances = [row["importance"] for row in rows]
    assert [row["importance_rank"] for row in rows] == list(range(1, 21))
    assert importances == sorted(importances, reverse=True)
    assert 0.4 <= sum(importances) <= 1
    assert len({row["component"] for row in rows if row["component"] < 40}) >= 15
    assert all(row["name"] == f"PCA_{row['component']}" for row in rows)


def test_predictions_for_unlabelled_photos_mostly_match_nearest_centroid(spark, tables):
    rows, matrix = samples.load_usable_features(tables)
    labels = np.array([row["label"] for row in rows], object)
    stds = matrix.std(axis=0, ddof=1)
    stds[stds == 0] = np.inf
    centroids = {label: matrix[labels == label].mean(axis=0) for label in set(labels)}
    unlabelled_vectors = {
        row["path"]: plain.to_finite_vector(row["features"])
        for row in read_table_records(tables, "image_features")
        if row["label"] is None
    }
    predictions = collect_by_path(
        training.predict_unlabelled(spark, tables), "predicted_label"
    )
    assert {path: label is None for path, label in predictions.items()} == {
        path: vector is None for path, vector in unlabelled_vectors.items()
    }

    def find_nearest_class(vector):
        return min(
            centroids,
            key=lambda label: np.linalg.norm((centroids[label] - vector) / stds),
        )

    matches = [
        label == find_nearest_class(unlabelled_vectors[path])
        for path, label in predictions.items()
        if label
    ]
    assert np.mean(matches) >= 0.75


def test_augmented_training(spark, tables):
    rows = records(training.train_on_augmented(spark, tables))
    assert sorted(row["path"] for row in rows) == sorted(
        samples.load_readable_images(tables)
    )
    assert {(row["split"], row["examples"]) for row in rows} == {
        ("train", 2),
        ("test", 0),
    }
    assert held_out_accuracy(rows) >= 0.6


def test_both_extractors_meet_minimum_accuracy(spark, tables):
    rows = records(training.compare_feature_extractors(spark, tables))
    assert sorted(row["path"] for row in rows) == sorted(
        samples.load_readable_images(tables)
    )
    assert held_out_accuracy(rows, "handcrafted_label") >= 0.6
    assert held_out_accuracy(rows, "network_label") >= 0.6
