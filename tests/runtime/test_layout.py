"""Tests that joins and row numbering return the same rows with and without broadcasting."""

import pytest
from pyspark.sql import functions as F

from pixelgrove.runtime import layout
from pixelgrove.sources.tables import from_records
from tests.support.compare import assert_rows_equal, get_physical_plan

GROUP_SIZES = {"hot": 40, None: 9, "a": 3, "b": 2, "c": 1, "unlisted": 2}


@pytest.mark.parametrize("limit", [1, 2, 100])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_joins_group_stats_to_each_row(spark, how, limit):
    rows = [
        (key, number) for key, size in GROUP_SIZES.items() for number in range(size)
    ]
    sizes = {key: size for key, size in GROUP_SIZES.items() if key != "unlisted"} | {
        "unused": 0
    }
    df = from_records(spark, rows, "key string, number int")
    stats_df = from_records(spark, sizes.items(), "key string, size int")
    expected = [
        {"key": key, "number": number, "size": sizes.get(key)}
        for key, number in rows
        if how == "left" or key in sizes
    ]
    assert_rows_equal(
        layout.join_group_stats(df, stats_df, "key", "size", how, limit), expected
    )


def test_materialize_if_small_respects_row_limit(spark):
    assert layout.materialize_if_small(spark.range(3), 3).count() == 3
    assert layout.materialize_if_small(spark.range(4), 3) is None


@pytest.mark.parametrize("words", [1, 1 << 10])
@pytest.mark.parametrize("count", [0, 100])
def test_bloom_filter_splits_rows_without_false_negatives(
    spark, monkeypatch, count, words
):
    monkeypatch.setattr(layout, "MAX_FILTER_WORDS", words)
    candidate_ids, unmatched_ids = (
        [row.id for row in join_fn(spark.range(1000), spark.range(count)).collect()]
        for join_fn in (layout.bloom_semi_join, layout.bloom_anti_join)
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(1000))
    assert set(candidate_ids) >= set(range(count))


def test_row_numbers_are_consecutive_across_range_partitions(
    spark, tiny_broadcasts, with_setting
):
    with_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = layout.with_row_number(spark.range(500), "position", F.desc("id"))
    assert_rows_equal(numbered_df, [{"id": i, "position": 500 - i} for i in range(500)])


def test_repartitions_only_small_scans(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        layout.repartition_small_scan(spark.range(0, 100, 1, 1)).rdd.getNumPartitions()
        == cores
    )
    assert "Exchange" not in get_physical_plan(
        layout.repartition_small_scan(spark.range(0, 100, 1, cores + 1))
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    top_df = layout.top_n_per_group(df, ["key"], [F.desc("id")], 2, "rank")
    assert "Partial" in get_physical_plan(top_df).split("Exchange")[1]
    assert sorted(map(tuple, top_df.collect())) == [
        (96, 0, 2),
        (97, 1, 2),
        (98, 0, 1),
        (99, 1, 1),
    ]
