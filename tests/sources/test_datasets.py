"""Tests for Parquet, CSV and JSON round trips, and for building DataFrames from records."""

import csv
import json
from math import inf, nan

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from pixelgrove.sources import datasets, reports
from pixelgrove.sources.tables import TIMINGS_TYPE, from_records
from tests.support.builders import NOON, make_features_df
from tests.support.compare import assert_rows_equal, records

EDGE_CASE_LABELS = [
    " outer ",
    "a,b",
    'say "hi"',
    "back\\slash\\",
    "Pêlune",
    "two\nlines",
    "a\r\nb",
    "",
    None,
]


@pytest.mark.parametrize(
    "legacy, list_field", [(False, "list.element"), (True, "bag.array")]
)
def test_features_round_trip_in_standard_and_legacy_parquet(
    spark, tmp_path, legacy, list_field
):
    df = make_features_df(
        spark, [("a", None, None), ("b", "é", []), ("c", "", [1.5, None, nan, -inf])]
    )
    datasets.write_features(
        make_features_df(spark, [("stale", "x", [0])]), str(tmp_path)
    )
    datasets.write_features(df, str(tmp_path), legacy=legacy)
    assert_rows_equal(
        datasets.read_features(spark, str(tmp_path)), records(df), rel=0, atol=0
    )
    column_path = pq.ParquetFile(next(tmp_path.glob("*.parquet"))).schema.column(2).path
    assert column_path == f"features.{list_field}"
    assert spark.conf.get("spark.sql.parquet.writeLegacyFormat") == "false"


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "holiday.jpg").write_bytes(b"x")
    for location in (tmp_path, tmp_path / "holiday.jpg"):
        with pytest.raises(FileExistsError, match="holiday.jpg"):
            datasets.write_features(make_features_df(spark, []), str(location))
    assert (tmp_path / "holiday.jpg").read_bytes() == b"x"


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trip_preserves_components_and_special_characters(
    spark, tmp_path, single_file
):
    rows = [(f"#{label}/x", label, [1 / 3, -1e-300]) for label in EDGE_CASE_LABELS] + [
        ("path", "label", [0, 1])
    ]
    df = from_records(
        spark, rows, "path string, label string, components array<double>"
    )
    for _ in range(2):
        datasets.export_components_csv(df, str(tmp_path), 2, single_file=single_file)
    assert_rows_equal(
        datasets.read_components_csv(spark, str(tmp_path), 2),
        records(df),
        rel=0,
        atol=0,
    )

    parts = [
        list(csv.reader(part.open(newline="", encoding="utf-8")))
        for part in tmp_path.glob("*.csv")
    ]
    assert (len(parts) == 1) == single_file
    assert all(part[0] == ["path", "label", "PC1", "PC2"] for part in parts)
    assert sorted(line[0] for part in parts for line in part[1:]) == sorted(
        row[0] for row in rows
    )


def test_reports_are_nested_on_write_and_flattened_on_read(spark, tmp_path):
    runs = [
        (1, NOON, ["b", None], 0.5, [("load", 1.5), ("train", None), ("score", 2.0)]),
        (2, NOON, [], None, [("load", None)]),
        (3, NOON, None, None, None),
    ]
    schema = (
        "run_id bigint, started_at timestamp, classes array<string>, accuracy double, "
        f"timings {TIMINGS_TYPE}"
    )
    runs_df = from_records(spark, runs, schema)
    reports.write_reports(runs_df, str(tmp_path))

    lines = [
        line
        for part in tmp_path.glob("*.json")
        for line in part.read_text().splitlines()
    ]
    first_report = min(map(json.loads, lines), key=lambda record: record["run_id"])
    assert list(first_report) == [
        "run_id",
        "run_name",
        *reports.REPORT_SECTIONS,
        "timestamp",
    ]
    assert (first_report["run_name"], first_report["timestamp"]) == (
        "results_20250301_120000",
        "2025-03-01T12:00:00.000000Z",
    )
    assert first_report["data"]["classes"] == ["b", None]

    stored_df = reports.read_reports(spark, str(tmp_path)).orderBy("run_id")
    assert records(stored_df.select(runs_df.columns)) == records(runs_df)
    assert [row["total_seconds"] for row in records(stored_df)] == [3.5, None, None]


def test_from_records_accepts_named_and_positional_fields(spark):
    rows = [
        {"tags": ["a", None], "id": 1},
        (2, []),
        {"id": 3},
        Row(tags=["z"], id=4),
        Row(5, None),
    ]
    df = from_records(spark, rows, "id bigint, tags array<string>")
    expected = [(1, ["a", None]), (2, []), (3, None), (4, ["z"]), (5, None)]
    assert [tuple(row) for row in df.collect()] == expected


def test_from_records_preserves_schema_for_empty_input(spark):
    df = from_records(spark, [], f"id int, timings {TIMINGS_TYPE}")
    assert (df.count(), df.dtypes) == (0, [("id", "int"), ("timings", TIMINGS_TYPE)])


@pytest.mark.parametrize("record", [(1,), (1, "a", "extra"), {"id": 1, "nmae": "a"}])
def test_from_records_rejects_schema_mismatch(spark, record):
    with pytest.raises(ValueError, match="A record has"):
        from_records(spark, [record], "id int, name string")
