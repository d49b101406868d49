"""Helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from terracut.sources.catalog import quote

ORIGINAL_ROW_COLUMN = "original"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return col(quote(name))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it matches no existing column, ignoring case."""
    while name.lower() in map(str.lower, rows.columns):
        name += "_"
    return name


def original(name: str) -> Column:
    """Reference an input column after ``wrap_rows``. Unlike a working copy, it adds no shuffle data."""
    return col(ORIGINAL_ROW_COLUMN)[name]


def wrap_rows(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in the ``original`` struct so they cannot collide with the working columns."""
    row_struct = struct(*map(column, rows.columns)).alias(ORIGINAL_ROW_COLUMN)
    return rows.select(
        row_struct, *(value.alias(name) for name, value in working_columns.items())
    )


def unwrap_rows(
    rows: DataFrame, result_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the input columns and add the result columns, overwriting any with the same name."""
    input_columns = {
        name: original(name) for name in rows.schema[ORIGINAL_ROW_COLUMN].dataType.names
    }
    return rows.select(
        *(
            value.alias(name)
            for name, value in {**input_columns, **(result_columns or {})}.items()
        )
    )
