"""Tests that compare queries with their SQL equivalents, run in DuckDB on the sample tables."""

import pytest

from pixelgrove.queries import (
    classes,
    evaluation,
    features,
    files,
    neighbors,
    reduction,
    thinning,
)
from tests.support.compare import assert_matches_sql

STATEMENTS = {
    files.discover_images: files.DISCOVERED_IMAGES_SQL,
    files.union_collections: files.ALL_COLLECTIONS_SQL,
    files.collapse_whitespace: files.COLLAPSED_WHITESPACE_SQL,
    thinning.pairwise_hamming: thinning.PAIR_DISTANCES_SQL,
    thinning.most_distant_image: thinning.MOST_DISTANT_IMAGES_SQL,
    thinning.diverse_subset: thinning.DIVERSE_SUBSETS_SQL,
    thinning.nearest_kept_image: thinning.NEAREST_KEPT_IMAGES_SQL,
    thinning.prune_manifest: thinning.PRUNE_MANIFEST_SQL,
    thinning.remaining_after_pruning: thinning.REMAINING_HASHES_SQL,
    thinning.prune_summary: thinning.PRUNE_SUMMARY_SQL,
    thinning.thinning_diversity_gain: thinning.DIVERSITY_GAIN_SQL,
    features.feature_shape: features.FEATURE_SHAPE_SQL,
    features.conform_feature_vectors: features.CONFORMED_VECTORS_SQL,
    features.preview_features: features.FIRST_ROWS_SQL,
    features.feature_store_round_trip: features.STORED_FEATURES_SQL,
    features.project_features: features.EMBEDDINGS_AS_FEATURES_SQL,
    classes.filter_class: classes.CLASS_SIDES_SQL,
    classes.class_balance: classes.CLASS_BALANCE_SQL,
    classes.class_representatives: classes.CLASS_REPRESENTATIVES_SQL,
    classes.distinct_labels: classes.LABEL_LIST_SQL,
    classes.index_labels: classes.INDEXED_LABELS_SQL,
    classes.train_test_split: classes.SPLIT_ROWS_SQL,
    classes.dataset_counts: classes.SPLIT_COUNTS_SQL,
    classes.sample_capped: classes.SAMPLED_ROWS_SQL,
    classes.rebalance_classes: classes.REBALANCED_ROWS_SQL,
    reduction.scaler_stats: reduction.DIMENSION_STATS_SQL,
    reduction.scale_features: reduction.SCALED_FEATURES_SQL,
    neighbors.class_lookalikes_all_dimensions: neighbors.CLASS_LOOKALIKES_SQL,
    neighbors.nearest_to_probes: neighbors.NEAREST_TO_PROBES_SQL,
    neighbors.nearest_to_point: neighbors.NEAREST_TO_MEAN_SQL,
    evaluation.join_predictions: evaluation.JOINED_PREDICTIONS_SQL,
    evaluation.ensemble_vote: evaluation.MAJORITY_VOTES_SQL,
    evaluation.misclassified_images: evaluation.MISCLASSIFIED_IMAGES_SQL,
    evaluation.confusion_counts: evaluation.CONFUSION_COUNTS_SQL,
    evaluation.per_class_metrics: evaluation.CLASS_SCORES_SQL,
    evaluation.classification_metrics: evaluation.MODEL_SCORES_SQL,
    evaluation.run_reports: evaluation.RUN_SUMMARIES_SQL,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), STATEMENTS[query], tables)
