"""Tests that physical query plans prune unused columns and avoid unnecessary shuffles."""

import re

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
from tests.support.compare import get_physical_plan


@pytest.mark.parametrize(
    "query, columns",
    [
        (files.discover_images, {"path"}),
        (features.feature_shape, {"features"}),
        (classes.class_balance, {"label"}),
        (classes.index_labels, {"path", "label"}),
        (classes.rebalance_classes, {"path", "label"}),
        (thinning.prune_summary, {"folder", "phash"}),
    ],
)
def test_column_pruning(spark, tables, query, columns):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_physical_plan(query(spark, tables))
    )
    assert set(re.findall(r"(\w+)#", ",".join(scans))) == columns


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (files.discover_images, 0),
        (files.image_sizes, 0),
        (classes.index_labels, 0),
        (classes.train_test_split, 0),
        (reduction.pca_project, 0),
        (neighbors.nearest_to_probes, 1),
        (neighbors.approx_lookalikes_every_image, 3),
        (thinning.prune_manifest, 1),
        (thinning.pairwise_hamming, 2),
        (evaluation.ensemble_vote, 1),
    ],
)
def test_shuffle_count_in_result_plan(spark, tables, query, shuffles):
    assert (
        len(re.findall(r"\bExchange ", get_physical_plan(query(spark, tables))))
        == shuffles
    )
