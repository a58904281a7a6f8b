"""Compare Spark results with DuckDB results or Python rows, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each archive table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with naive UTC timestamps regardless of the local time zone."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in df.toArrow().columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def collect_records(df: DataFrame) -> list[dict[str, Any]]:
    column_names = df.columns
    return [dict(zip(column_names, row, strict=True)) for row in collect_rows(df)]


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    actual_rows = sorted(collect_rows(df), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert left == right or _rows_approx_equal(left, right), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, column order, types and rows match the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_schema = list(
            zip(expected.columns, map(str, expected.types), strict=True)
        )
        actual_schema = [
            (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
        ]
        assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
        assert_rows(df, expected.fetchall())


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(map(_values_approx_equal, left, right))


def _values_approx_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _row_sort_key(row: tuple) -> list[str]:
    return [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]
