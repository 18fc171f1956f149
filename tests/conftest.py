"""Shared pytest fixtures, including the Spark session and sample tables."""

import os
from pathlib import Path

import pytest

from pixelgrove.runtime import layout
from pixelgrove.runtime.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        # Use eight cores and allow one retry per task.
        "spark.master": "local[8,2]",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A large UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("pixelgrove-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the sample table directory named by TEST_DATA_SET (default ``sf0.01``)."""
    return str(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATA_SET", "sf0.01"))
    )


@pytest.fixture
def tiny_broadcasts(monkeypatch):
    """Lower the broadcast threshold so small test tables exercise the non-broadcast code paths."""
    monkeypatch.setattr(layout, "BROADCAST_ROWS", 2)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffled":
        request.getfixturevalue("tiny_broadcasts")


@pytest.fixture
def with_setting(spark):
    """Yield a function that overrides a SQL config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def fetched_matrices(spark, monkeypatch) -> list[int]:
    """Record how many scatter matrices reach the driver each time moments are collected."""
    counts, dataframe_cls = [], type(spark.range(0))
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        if "scatter" in table.column_names:
            counts.append(table.num_rows)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return counts


@pytest.fixture
def stored_columns(spark, monkeypatch) -> set[str]:
    """Record the names of all columns written to the checkpoint directory."""
    column_names = set()
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        column_names.update(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return column_names
