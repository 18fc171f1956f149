"""Test level-wise random forest training against brute force and across data layouts."""

import pickle
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from pixelgrove.functions.splits import (
    Histograms,
    find_best_splits,
    distinct_keys,
    sum_by_key,
)
from pixelgrove.operators import forest, forest_model
from pixelgrove.operators.learners import INPUT, TARGET, Forest, TrainingSet

SMALL_FOREST = Forest(trees=3, max_depth=5, min_rows_per_leaf=2)
THREE_BINS = forest_model.Bins([np.array([0.5, 1.5])])


def make_training_set(spark, count: int, label, *features) -> TrainingSet:
    df = spark.range(count).select(
        F.col("id").cast("string").alias("path"),
        label.cast("double").alias(TARGET),
        array_to_vector(F.array(*features).cast("array<double>")).alias(INPUT),
    )
    return TrainingSet(df, count * len(features))


def make_random_training_set(spark, count: int) -> TrainingSet:
    """Build a training set with random labels, five random features and four constant features."""
    label, *features = (F.hash("id", F.lit(salt)) for salt in range(6))
    return make_training_set(spark, count, F.pmod(label, 4), *features, *[F.lit(1)] * 4)


def collect_probabilities(model, df) -> dict[str, list[float]]:
    scored_df = model.transform(df, {model.probabilityCol: "chances"})
    return {row.path: list(row.chances) for row in scored_df.collect()}


@pytest.mark.parametrize("min_rows", [1, 9, 500])
def test_splits_from_merged_histograms_match_brute_force(min_rows):
    rng, (num_nodes, num_classes, num_slots, num_bins) = np.random.default_rng(0), (
        7,
        4,
        3,
        5,
    )
    node, label, weight = rng.integers(
        [0, 0, 1], [num_nodes, num_classes, 4], (200, 3)
    ).T
    values = rng.integers(0, num_bins, (200, num_slots))

    def build_histograms(rows: slice) -> Histograms:
        pairs, inverse = np.unique(
            node[rows] * num_classes + label[rows], return_inverse=True
        )
        cells = (
            inverse[:, None] * num_slots + np.arange(num_slots)
        ) * num_bins + values[rows]
        totals = np.bincount(inverse, weight[rows]).astype(int)
        partial = Histograms(pairs, totals, *sum_by_key(cells, weight[rows, None]))
        return Histograms.unpack(partial.pack())

    def compute_gini_gain(node_mask: np.ndarray, slot: int, threshold: int) -> float:
        masks = (
            node_mask,
            node_mask & (values[:, slot] <= threshold),
            node_mask & (values[:, slot] > threshold),
        )
        counts = [np.bincount(label[mask], weight[mask]) for mask in masks]
        if min(map(sum, counts)) < min_rows:
            return 0.0
        parent, left, right = (
            c.sum() * (1 - ((c / c.sum()) ** 2).sum()) for c in counts
        )
        return parent - left - right

    merged = Histograms.merged(
        [build_histograms(slice(30)), build_histograms(slice(30, None))],
        num_slots * num_bins,
    )
    slot, threshold, gains, left_counts = find_best_splits(
        merged, merged.pairs // num_classes, num_slots, num_bins, min_rows
    )
    for node_id in range(num_nodes):
        best_gain = max(
            compute_gini_gain(node == node_id, *split)
            for split in np.ndindex(num_slots, num_bins)
        )
        assert gains[node_id] == pytest.approx(best_gain)
        assert compute_gini_gain(
            node == node_id, slot[node_id], threshold[node_id]
        ) == pytest.approx(best_gain)
    left_mask = values[np.arange(200), slot[node]] <= threshold[node]
    assert list(left_counts) == list(
        np.bincount(node * num_classes + label, weight * left_mask)[merged.pairs]
    )


@pytest.fixture(scope="module")
def model(spark):
    return Forest(trees=30, max_depth=6).fit(make_random_training_set(spark, 4000))


def test_forest_stores_nodes_in_table_instead_of_driver_memory(spark, model, tmp_path):
    model.save(str(tmp_path / "forest"))
    loaded_model = type(model).load(str(tmp_path / "forest"))
    df = make_random_training_set(spark, 50).rows
    assert collect_probabilities(loaded_model, df) == collect_probabilities(model, df)
    assert loaded_model.totalNumNodes == model.totalNumNodes > 2000
    assert len(pickle.dumps(model)) < 5000 and len(pickle.dumps(loaded_model)) < 5000


def test_probabilities_are_independent_of_row_tree_and_node_batching(
    spark, monkeypatch
):
    training_set = make_random_training_set(spark, 200)
    baseline_model = SMALL_FOREST.fit(training_set)
    expected = collect_probabilities(baseline_model, training_set.rows)
    monkeypatch.setattr(forest, "MIN_BLOCK_ROWS", 30)
    monkeypatch.setattr(forest, "NODES_PER_RANGE", 3)
    monkeypatch.setattr(forest_model, "SCORED_VOTES", 40)
    batched_model = SMALL_FOREST.fit(training_set)
    assert batched_model.nodes.count() > baseline_model.nodes.count()
    assert collect_probabilities(batched_model, training_set.rows) == expected
    assert list(batched_model.featureImportances)[5:] == [0] * 4


def test_leaves_count_each_sample_once_and_respect_size_and_depth_limits(spark):
    training_set = make_random_training_set(spark, 2000)
    learner = replace(SMALL_FOREST, min_rows_per_leaf=20, subsample=0.5)

    def collect_leaves(model) -> list:
        counts_df = model.nodes.select(
            "tree", "depth", F.inline(F.arrays_zip(*forest_model.LEAVES))
        )
        row_count = F.sum("leaf_rows").alias("rows")
        return (
            counts_df.groupBy("tree", "depth", "leaf_branch").agg(row_count).collect()
        )

    leaves = collect_leaves(learner.fit(training_set))
    roots = collect_leaves(replace(learner, max_depth=0).fit(training_set))
    assert (
        min(leaf.rows for leaf in leaves) >= 20
        and max(leaf.depth for leaf in leaves) == 4
    )
    assert len(roots) == learner.trees
    for root in roots:
        assert sum(leaf.rows for leaf in leaves if leaf.tree == root.tree) == root.rows
        assert root.rows == pytest.approx(1000, abs=130)


def test_forest_does_not_downsample_large_training_set(spark):
    training_set = make_training_set(spark, 150_000, F.col("id") % 2, F.col("id") % 2)
    (stump,) = Forest(trees=1, max_depth=1).fit(training_set).nodes.collect()
    assert sum(stump.leaf_rows) == pytest.approx(150_000, rel=0.01)


def get_candidate_features(num_varying: int, width: int) -> np.ndarray:
    bins = forest_model.Bins([np.zeros(int(i < num_varying)) for i in range(width)])
    builder = forest._LevelBuilder(SMALL_FOREST, bins, 2, "", 1, 1, 3, None, None)
    return builder._tried(0, np.arange(width))


def test_nodes_use_sqrt_feature_subset_on_wide_input():
    candidates = get_candidate_features(1280, 1280)
    assert (
        {len(set(features)) for features in candidates} == {candidates.shape[1]} == {36}
    )
    assert set(np.bincount(candidates.ravel())) == {36}


def test_importances_equal_mean_of_normalized_tree_gains(model):
    gains = np.zeros((model.getNumTrees, model.numFeatures))
    for row in model.nodes.collect():
        np.add.at(gains[row.tree], row.feature, row.gain)
    gains = gains[gains.any(axis=1)]
    expected = (gains / gains.sum(axis=1, keepdims=True)).mean(axis=0)
    np.testing.assert_allclose(model.featureImportances.toArray(), expected)


def test_constant_features_are_sampled_uniformly_but_use_few_slots():
    candidates = get_candidate_features(64, 512)
    assert (
        set(np.bincount(candidates.ravel())[:64]) == {23} and candidates.shape[1] < 12
    )


@pytest.mark.parametrize("greatest", [1, 50, 10**12])
def test_distinct_keys_handles_dense_and_sparse_ranges(greatest):
    keys = np.random.default_rng(0).integers(0, greatest, 40)
    distinct, inverse = distinct_keys(keys)
    assert list(distinct) == sorted(set(keys)) and list(distinct[inverse]) == list(keys)


def test_level_builder_skips_finished_trees(monkeypatch):
    stump = {"feature": np.array([0]), "cut": np.array([0]), "levels": 1}
    trees = [
        stump | {"grows": np.array([False, is_active])}
        for is_active in (False, True, False)
    ]
    descend_calls = []

    def spy_on_descend(tree, *args):
        descend_calls.append(tree["grows"].any())
        return forest_model.descend(tree, *args)

    monkeypatch.setattr(forest, "read_trees", lambda *args: iter(trees))
    monkeypatch.setattr(forest, "descend", spy_on_descend)
    keys = np.arange(90)
    builder = forest._LevelBuilder(SMALL_FOREST, THREE_BINS, 2, "", 1, 1, 1, None, None)
    columns = {"label": keys % 2, "key": keys, "copies": np.full(90, 300)}
    batch = pa.record_batch(columns | {"bins": [bytes([0, key % 3]) for key in keys]})
    (counts,) = builder.count(iter([batch[:40], batch[40:]]))
    histograms = Histograms.unpack(counts["histograms"][0].as_py())
    sample_weights = builder._bootstrap(1, keys) * (keys % 3 > 0)
    assert descend_calls == [True] and counts["tree"].to_pylist() == [1]
    assert list(histograms.totals) == list(300 * np.bincount(keys % 2, sample_weights))
