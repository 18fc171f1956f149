"""Helpers for comparing DataFrames with expected rows, ignoring row order."""

from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_by_path(df: DataFrame, column: str) -> dict:
    """Collect ``column`` into a dict keyed by path, asserting that paths are unique."""
    rows = records(df.select("path", column))
    values = {row["path"]: row[column] for row in rows}
    assert len(values) == len(rows)
    return values


@cache
def read_table_records(folder: str, name: str) -> list[dict]:
    """Read a sample Parquet table as a list of dicts, without using Spark."""
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def assert_rows_equal(
    df: DataFrame, expected: list[dict], rel: float = 1e-9, atol: float = 1e-9
):
    """Assert that ``df`` has exactly the expected rows and columns, within float tolerance."""
    actual = records(df)
    assert len(actual) == len(expected)
    exact_cols = [
        name for name, dtype in df.dtypes if not dtype.startswith(("array", "double"))
    ]
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]

    def sort_key(row):
        rounded = [row[name] and round(row[name], 2) for name in double_cols]
        return [str(row[name]) for name in exact_cols], str(rounded)

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        for name, dtype in df.dtypes:
            err_msg = f"{name} of {sort_key(actual_row)[0][:2]}"
            if (
                dtype in ("double", "array<double>", "array<float>")
                and expected_row[name] is not None
            ):
                null_masks = (
                    np.equal(x, None) for x in (actual_row[name], expected_row[name])
                )
                assert np.array_equal(*null_masks), err_msg
                left, right = (
                    np.array(x, float) for x in (actual_row[name], expected_row[name])
                )
                np.testing.assert_allclose(left, right, rel, atol, err_msg=err_msg)
            else:
                assert actual_row[name] == expected_row[name], err_msg


def assert_matches_sql(df: DataFrame, sql: str, folder: str):
    """Assert that ``df`` matches the result of ``sql`` run in DuckDB on the ``folder`` tables."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table_path in Path(folder).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        assert_rows_equal(df, conn.sql(sql).to_arrow_table().to_pylist())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df: DataFrame, column: str) -> list[int]:
    """Return rows written per shuffle containing ``column``. Collect ``df`` with AQE off first."""

    def visit(node) -> list[int]:
        children = (
            node.children().apply(index) for index in range(node.children().size())
        )
        counts = [count for child in children for count in visit(child)]
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        return counts

    return visit(df._jdf.queryExecution().executedPlan())
