"""Helpers for comparing Spark results with DuckDB results on the same files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    return connection


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows of `df` as plain tuples in a deterministic order."""
    return _sort_rows(map(tuple, df.collect()))


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as `sql` returns in DuckDB."""
    expected = connect(data_dir).sql(sql)
    expected_types = [
        _SPARK_TYPE.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, expected_types)
    ), f"{df.dtypes} != {expected.description}"
    assert_rows_equal(rows(df), expected.fetchall())


def _values_match(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted


def _sort_rows(records) -> list[tuple]:
    """Sort by non-float columns first, so that rounding errors cannot misalign two results."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(records, key=sort_key)
