"""Helpers for adding columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct once per row.

    Catalyst inlines a projected expression into every filter that uses it, which would decode a
    geometry several times. It doesn't inline generator output, and still pushes filters on the
    other columns down to the scan.
    """
    return df.select("*", inline(array(struct)))
