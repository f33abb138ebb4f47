"""Helpers for order-insensitive result comparison with a floating-point tolerance."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pillarwatch.schemas import TABLE_SCHEMAS


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result's rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    actual = collect_sorted_rows(result)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _rows_match(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_result(
    result: DataFrame, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    actual = result.toArrow()
    expected = pa.table(connection.sql(query))
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_rows(actual, collect_sorted_rows(expected))


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(arrow_type: pa.DataType) -> str:
        return (
            f"list of {arrow_type.value_type}"
            if pa.types.is_list(arrow_type)
            else str(arrow_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return [(value is not None, value) for value in map(_mask_float, row)], floats

    return sorted(map(tuple, rows), key=sort_key)


def _mask_float(value: object) -> object:
    return None if isinstance(value, float) else value


def _rows_match(actual: tuple, expected: tuple, tolerance: float) -> bool:
    return len(actual) == len(expected) and all(
        (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual, expected)
    )
