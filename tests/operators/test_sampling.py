"""Tests for train/test splitting, sampling and oversampling."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pixelgrove.operators import sampling
from pixelgrove.sources.tables import from_records
from tests.support.compare import collect_by_path, records

CLASS_SIZES = {"hot": 3000, "near": 2999, "third": 1000, "odd": 700, "lone": 1, None: 5}


@pytest.fixture(scope="module")
def rows(spark):
    data = [
        (f"{label}/{i}", label)
        for label, size in CLASS_SIZES.items()
        for i in range(size)
    ]
    return from_records(spark, data, "path string, label string")


def test_split_assignment_depends_only_on_path_and_seed(rows):
    splits = collect_by_path(sampling.train_test_split(rows), "split")
    assert Counter(splits.values())["test"] == pytest.approx(
        0.2 * len(splits), abs=1.8 * len(splits) ** 0.5
    )
    subset_df = (
        rows.filter(F.col("label") == "odd")
        .repartition(7)
        .withColumn("label", F.lit("renamed"))
    )
    assert (
        collect_by_path(sampling.train_test_split(subset_df), "split").items()
        <= splits.items()
    )
    assert collect_by_path(sampling.train_test_split(rows, seed=1), "split") != splits


def test_split_counts_sum_to_total(rows):
    counts = sampling.dataset_counts(sampling.train_test_split(rows)).first()
    assert (
        counts.train_samples + counts.test_samples
        == counts.total_images
        == sum(CLASS_SIZES.values())
    )
    assert counts.num_classes == 5


def test_sampling_is_deterministic_and_independent_of_split(rows):
    splits = collect_by_path(
        sampling.train_test_split(sampling.sample_capped(rows)), "split"
    )
    assert 870 <= len(splits) <= 1130
    assert Counter(splits.values())["test"] == pytest.approx(0.2 * len(splits), abs=60)
    assert (
        collect_by_path(sampling.sample_capped(rows.repartition(5)), "label").keys()
        == splits.keys()
    )


@pytest.mark.parametrize("size", [0, 1000])
def test_sampling_keeps_all_rows_when_within_cap(rows, size):
    assert sampling.sample_capped(rows.limit(size)).count() == size


def test_every_class_is_oversampled_to_majority_class_size(
    rows, either_join, monkeypatch
):
    monkeypatch.setattr(sampling, "COPIES_PER_RUN", 7)
    copy_numbers = defaultdict(lambda: defaultdict(list))
    for row in records(sampling.rebalance_classes(rows)):
        copy_numbers[row["label"]][row["path"]].append(row["copy_no"])
    assert {label: len(paths) for label, paths in copy_numbers.items()} == {
        label: size for label, size in CLASS_SIZES.items() if label
    }
    for paths in copy_numbers.values():
        counts = [len(copies) for copies in paths.values()]
        assert sum(counts) == 3000 and max(counts) - min(counts) <= 1
        assert all(
            sorted(copies) == list(range(1, len(copies) + 1))
            for copies in paths.values()
        )


def test_oversampling_counts_are_independent_of_partitioning(rows):
    copies = collect_by_path(sampling.compute_oversampling_counts(rows), "copies")
    assert (
        collect_by_path(
            sampling.compute_oversampling_counts(rows.repartition(7)), "copies"
        )
        == copies
    )
    assert (
        collect_by_path(sampling.compute_oversampling_counts(rows, seed=1), "copies")
        != copies
    )


def test_copies_of_one_row_span_multiple_partitions(rows, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_RUN", 100)
    oversampled_df = sampling.rebalance_classes(rows).withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        oversampled_df.filter(F.col("label") == "lone")
        .select("task")
        .distinct()
        .count()
        > 1
    )


def test_amplify_squares_imbalance_ratio(rows):
    amplified_df = sampling.rebalance_classes(
        rows.filter(F.col("label").isin("odd", "hot")), amplify=True
    )
    assert dict(amplified_df.groupBy("label").count().collect()) == {
        "odd": 700,
        "hot": 3000**2 // 700,
    }


def test_rebalancing_unlabelled_input_returns_no_rows(rows):
    assert sampling.rebalance_classes(rows.filter(F.col("label").isNull())).count() == 0
