"""Helpers for comparing query results as multisets of rows and running DuckDB SQL on a data directory."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support.awkward_data import SCHEMAS


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(query).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else str(value) for value in row]
    return non_float_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _values_match(actual[key], expected[key], tolerance) for key in actual
        )
    return actual == expected


def assert_same_rows(
    result: DataFrame | pa.Table,
    expected: Iterable[tuple],
    ordered: bool = False,
    tolerance: float = 1e-12,
):
    actual = to_tuples(result)
    expected = list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(row, expected_row, strict=True)
        ), f"{row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: pa.Table, data_dir: str, query: str):
    """Assert that the result matches the query's output. Row order is checked if ORDER BY starts a new line."""
    expected = run_sql(data_dir, query)
    assert (
        result.column_names == expected.column_names
    ), f"{result.column_names} instead of {expected.column_names}"
    assert_same_rows(result, to_tuples(expected), ordered="\nORDER BY" in query)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
