"""Helpers for comparing DataFrames with each other, expected rows and DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def fetch_sql_rows(sql: str, data_dir: str | Path) -> list[tuple]:
    """Run a DuckDB query against the tables in `data_dir` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows, ignoring order and floating-point error."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame's schema and rows match a DuckDB query against `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        duckdb_types = [str(data_type).lower() for data_type in expected.types]
        expected_dtypes = list(
            zip(
                expected.columns,
                (_SPARK_TYPE_NAMES.get(name, name) for name in duckdb_types),
            )
        )
        assert (
            actual_df.dtypes == expected_dtypes
        ), f"{actual_df.dtypes} != {expected_dtypes}"
        assert_same_rows(actual_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once `df` is collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=_row_sort_key)


def _row_sort_key(row: Sequence) -> tuple:
    non_float_key = ["" if isinstance(value, float) else str(value) for value in row]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-14)
    return got == wanted
