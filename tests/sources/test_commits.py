"""Tests for upserts, compaction and atomic commits of datasets and saved models."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pixelgrove.sources import commits
from pixelgrove.sources.commits import AppendOnlyDataset, KeyedDataset
from pixelgrove.sources.models import load_or_fit
from pixelgrove.sources.tables import from_records
from tests.support.compare import get_physical_plan

SCHEMA = "name string, value int"


@pytest.fixture
def rows(spark):
    return lambda *records: from_records(spark, records, SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedDataset(spark, str(tmp_path / "data"), SCHEMA, key=["name"])


def content(dataset) -> list[tuple]:
    return [tuple(row) for row in dataset.read().orderBy("name", "value").collect()]


def test_last_write_wins_per_key(keyed, rows):
    assert content(keyed) == []
    keyed.upsert(rows(("a", 1), ("b", 1), (None, 1)))
    keyed.upsert(rows(("b", 2), (None, 2), ("c", 2)))
    keyed.upsert(rows())
    keyed.upsert(rows(("c", 0)))
    assert content(keyed) == [(None, 2), ("a", 1), ("b", 2), ("c", 0)]
    keyed.replace(rows(("z", 9)))
    assert content(keyed) == [("z", 9)]


def test_compaction_bounds_number_of_commits_read(keyed, rows, monkeypatch):
    monkeypatch.setattr(commits, "MIN_CHANGES_TO_FOLD", 2)
    for i in range(7):
        keyed.upsert(rows((f"key {i}", i), ("latest", i)))
        assert len({Path(file).parent for file in keyed.read().inputFiles()}) <= 3
    assert content(keyed) == [*((f"key {i}", i) for i in range(7)), ("latest", 6)]


def test_small_upserts_do_not_rewrite_or_shuffle_large_snapshot(
    spark, keyed, rows, monkeypatch
):
    monkeypatch.setattr(commits, "MIN_CHANGES_TO_FOLD", 2)
    keyed.replace(
        spark.range(20_000).selectExpr("md5(string(id)) AS name", "int(id) AS value")
    )
    for i in range(3):
        keyed.upsert(rows(("latest", i)))
    assert len(list(Path(keyed.root).glob("*-snapshot"))) == 1
    assert (
        "BroadcastHashJoin" in get_physical_plan(keyed.read())
        and keyed.read().count() == 20_001
    )


def test_minor_compaction_merges_small_upserts(spark, keyed, rows, monkeypatch):
    monkeypatch.setattr(commits, "MIN_CHANGES_TO_FOLD", 3)
    keyed.replace(
        spark.range(20_000).selectExpr("md5(string(id)) AS name", "-1 AS value")
    )
    for i in range(6):
        keyed.upsert(rows((f"key {i}", i), ("latest", i)))
        assert len({Path(file).parent for file in keyed.versions().inputFiles()}) <= 3
    upserted_rows = sorted(keyed.read().filter("value >= 0").collect())
    assert upserted_rows == [*((f"key {i}", i) for i in range(6)), ("latest", 5)]


def test_failed_upsert_preserves_existing_data(keyed, rows):
    keyed.replace(rows(("a", 1)))
    fail_expr = F.when(F.col("value") < 3, F.col("value")).otherwise(
        F.raise_error("executor lost")
    )
    with pytest.raises(Exception, match="executor lost"):
        keyed.upsert(
            rows(("a", 2), ("b", 3)).repartition(2).withColumn("value", fail_expr)
        )
    assert content(keyed) == [("a", 1)]
    keyed.upsert(rows(("b", 4)))
    assert content(keyed) == [("a", 1), ("b", 4)]


def test_read_ignores_uncommitted_files(spark, tmp_path, rows):
    dataset = AppendOnlyDataset(spark, str(tmp_path), SCHEMA)
    dataset.append(rows(("a", 1)))
    dataset.append(rows(("lost", 2)))
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    before_df = dataset.read()
    dataset.append(rows(("a", 1)))
    assert (before_df.count(), content(dataset)) == (1, [("a", 1), ("a", 1)])


def test_load_or_fit_ignores_partially_saved_model(spark, tmp_path):
    def make_fit_fn(name: str, fail_on_save: bool = False):
        def save(location: str):
            Path(location).mkdir(parents=True)
            Path(location, "name").write_text(name)
            if fail_on_save:
                raise InterruptedError

        return lambda: SimpleNamespace(name=name, save=save)

    def load(location: str):
        return SimpleNamespace(name=Path(location, "name").read_text())

    with pytest.raises(InterruptedError):
        load_or_fit(spark, str(tmp_path), load, make_fit_fn("first", fail_on_save=True))
    assert (
        load_or_fit(spark, str(tmp_path), load, make_fit_fn("second")).name == "second"
    )
    assert (
        load_or_fit(spark, str(tmp_path), load, make_fit_fn("third")).name == "second"
    )
