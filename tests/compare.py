"""Assertion helpers for comparing Spark results with expected rows and DuckDB queries."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.schemas import SOURCE_TABLES


def collect_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect rows as plain tuples. Converting through Arrow keeps timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    if isinstance(table, pa.Table):
        return list(zip(*[column.to_pylist() for column in table.columns]))
    return [tuple(row) for row in table]


def _sort_key(row: tuple) -> tuple:
    strings = [repr(value) if isinstance(value, str) else str(value) for value in row]
    non_float_key = [
        "" if isinstance(value, float) else text for value, text in zip(row, strings)
    ]
    return non_float_key, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), (
        len(actual),
        len(expected),
        actual[:3],
        expected[:3],
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw source in ``data_dir``."""
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(name)
    return connection


def _column_types(table: pa.Table) -> list[str]:
    return [
        str(dtype).partition("[")[0].removeprefix("large_")
        for dtype in table.schema.types
    ]


def assert_matches_sql(
    df: DataFrame, sql: str, source: str | duckdb.DuckDBPyConnection
) -> None:
    """Assert that column names, column types and rows match the DuckDB query result."""
    connection = connect_duckdb(source) if isinstance(source, str) else source
    actual = df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert _column_types(actual) == _column_types(expected)
    assert_rows_equal(actual, expected)
