"""Spatial predicates and expressions on a feature's stored bounding box."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from terracut.model import DEFAULT_REGION, Region

# Bounding box field names in current and legacy releases, ordered west, south, east, north.
BBOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")
LEGACY_BBOX_FIELDS = ("minx", "miny", "maxx", "maxy")


def get_bbox_fields(df: DataFrame) -> list[str]:
    """Return the west, south, east and north field paths of ``bbox`` for the current or legacy schema."""
    actual_fields = df.schema["bbox"].dataType.names
    for expected_fields in (BBOX_FIELDS, LEGACY_BBOX_FIELDS):
        if set(expected_fields) <= set(actual_fields):
            return [f"bbox.{name}" for name in expected_fields]
    raise ValueError(f"bbox follows no known convention: {actual_fields}")


def get_bbox_sql_type(df: DataFrame) -> str:
    """Return the SQL type of the ``bbox`` coordinates."""
    west_field = get_bbox_fields(df)[0].removeprefix("bbox.")
    return df.schema["bbox"].dataType[west_field].dataType.simpleString()


def region_bounds_sql(region: Region, sql_type: str = "double") -> list[str]:
    """Return a region's bounds as SQL literals.

    Bounds are cast to the bbox's type. Upcasting a float bbox instead would shift features that
    lie exactly on the boundary to one side of it, and would prevent Parquet predicate pushdown.
    """
    return [f"CAST({bound!r}D AS {sql_type})" for bound in region.bounds]


def bbox_is_complete_sql(fields: Sequence[str]) -> str:
    """Return a SQL predicate that no field is null or NaN. Spark sorts NaN highest, so comparisons aren't enough."""
    return (
        "("
        + " AND ".join(
            f"{field} IS NOT NULL AND NOT isnan({field})" for field in fields
        )
        + ")"
    )


def overlaps_region(df: DataFrame, region: Region = DEFAULT_REGION) -> Column:
    """Return whether ``bbox`` overlaps the region, excluding boundary-only contact. Never null."""
    xmin, ymin, xmax, ymax = fields = get_bbox_fields(df)
    west, south, east, north = region_bounds_sql(region, get_bbox_sql_type(df))
    inside_op = "OR" if region.crosses_antimeridian else "AND"
    return expr(
        f"({xmin} < {east} {inside_op} {xmax} > {west}) AND {ymin} < {north} AND {ymax} > {south} "
        f"AND {bbox_is_complete_sql(fields)}"
    )


def in_region(df: DataFrame, region: Region = DEFAULT_REGION) -> DataFrame:
    """Return features whose bbox overlaps the region, unclipped. The filter is pushed down to the Parquet scan."""
    return df.filter(overlaps_region(df, region))


def region_relation(df: DataFrame, region: Region = DEFAULT_REGION) -> Column:
    """Classify ``bbox`` relative to the region as no_box, outside, touching, inside or straddling."""
    xmin, ymin, xmax, ymax = fields = get_bbox_fields(df)
    west, south, east, north = region_bounds_sql(region, get_bbox_sql_type(df))
    inside_op, outside_op = (
        ("OR", "AND") if region.crosses_antimeridian else ("AND", "OR")
    )
    return expr(f"""
        CASE
            WHEN NOT {bbox_is_complete_sql(fields)} THEN 'no_box'
            WHEN ({xmin} > {east} {outside_op} {xmax} < {west}) OR {ymin} > {north} OR {ymax} < {south}
                THEN 'outside'
            WHEN ({xmin} >= {east} {outside_op} {xmax} <= {west}) OR {ymin} = {north} OR {ymax} = {south}
                THEN 'touching'
            WHEN ({xmin} >= {west} {inside_op} {xmax} <= {east}) AND {ymin} >= {south} AND {ymax} <= {north}
                THEN 'inside'
            ELSE 'straddling'
        END""")


def has_centre(df: DataFrame) -> Column:
    """Return whether ``bbox`` is within valid longitude and latitude ranges, with min <= max on both axes."""
    xmin, ymin, xmax, ymax = get_bbox_fields(df)
    return expr(
        f"{xmin} >= -180 AND {xmin} <= {xmax} AND {xmax} <= 180 "
        f"AND {ymin} >= -90 AND {ymin} <= {ymax} AND {ymax} <= 90"
    )


def with_bbox_centre(df: DataFrame) -> DataFrame:
    """Add the midpoint of ``bbox`` as ``lon`` and ``lat``; both are null if the bbox is missing or invalid."""
    xmin, ymin, xmax, ymax = get_bbox_fields(df)
    is_valid = has_centre(df)
    return df.withColumns(
        {
            "lon": when(is_valid, expr(f"(double({xmin}) + double({xmax})) / 2")),
            "lat": when(is_valid, expr(f"(double({ymin}) + double({ymax})) / 2")),
        }
    )


def extent_aggregates(fields: Sequence[str] = BBOX_FIELDS) -> list[Column]:
    """Return aggregate expressions for the ``xmin``, ``ymin``, ``xmax`` and ``ymax`` of a group of bounding boxes."""
    agg_funcs = (F.min, F.min, F.max, F.max)
    return [
        agg_func(field).alias(name)
        for agg_func, field, name in zip(agg_funcs, fields, BBOX_FIELDS)
    ]
