"""Compare results as multisets of rows, and run SQL over a data folder with DuckDB."""

import datetime
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for export_path in Path(data_dir).glob("*.parquet"):
            files = export_path / "*.parquet" if export_path.is_dir() else export_path
            connection.read_parquet(str(files)).create_view(export_path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list, normalized and sorted for comparison."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    return sorted(map(_normalize_value, result), key=_sort_key)


def collect_order_ids(table) -> list[int]:
    """Return the order ID of each row in a catalog table, in ascending order."""
    return sorted(row.order_id for row in table.read().collect())


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, with a float tolerance for summation order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert (
                list(actual_row) == approx_row
            ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame | pa.Table, data_dir, sql: str) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert_same_rows(actual, expected)


def _column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type.id) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime.datetime):
        return value.astimezone(datetime.UTC)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row: tuple) -> tuple:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), repr(row)
