"""Match legacy release ids to current buildings by bounding box overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from terracut.functions.boxes import BBOX_FIELDS, get_bbox_fields, has_centre
from terracut.operators.features import deduplicate_by_id
from terracut.operators.grid import CellIndex, at_level, in_cells, level_for, point_box
from terracut.operators.joins import prepare_lookup_table
from terracut.sources.folders import Location
from terracut.sources.tables import read_table

MIN_OVERLAP = 0.5

# Pad the search by this fraction of the bbox size so that rounding errors can't drop a borderline match.
_TOLERANCE = 1e-3


def _box(features: DataFrame) -> Column:
    """Return the declared bbox as doubles, or null unless it has valid coordinates and a positive area."""
    xmin, ymin, xmax, ymax = bbox_cols = get_bbox_fields(features)
    bbox = struct(
        *(
            col(column).cast("double").alias(name)
            for column, name in zip(bbox_cols, BBOX_FIELDS)
        )
    )
    return when(
        has_centre(features) & expr(f"{xmin} < {xmax} AND {ymin} < {ymax}"), bbox
    )


def _span(bbox: str) -> str:
    return f"greatest({bbox}.xmax - {bbox}.xmin, {bbox}.ymax - {bbox}.ymin)"


def _area(bbox: str) -> str:
    return f"({bbox}.xmax - {bbox}.xmin) * ({bbox}.ymax - {bbox}.ymin)"


def match_by_bbox_iou(legacy: DataFrame, buildings: DataFrame) -> DataFrame:
    """Match each legacy id to the building with the highest bbox intersection over union (IoU), if at least 0.5.

    Boxes meeting that threshold contain each other's centres and differ in size by at most a factor
    of two, so each legacy bbox only probes one cell at one or two grid levels. Buildings with
    identical bboxes are deduplicated to the smallest id.
    """
    current_bboxes = buildings.groupBy(_box(buildings).alias("new")).agg(
        F.min("id").alias("building_id")
    )
    current_bboxes = at_level(
        current_bboxes.filter("new IS NOT NULL"), level_for(f"2 * {_span('new')}")
    )
    padded_bounds = [
        f"new.{field} {sign} {_TOLERANCE}D * {_span('new')}"
        for field, sign in zip(BBOX_FIELDS, "--++")
    ]
    index = CellIndex(in_cells(current_bboxes, padded_bounds))

    legacy_bboxes = legacy.select("id", _box(legacy).alias("old"))
    finest_level, coarsest_level = (
        level_for(f"{factor}D * {_span('old')}")
        for factor in (1 - _TOLERANCE, 4 + _TOLERANCE)
    )
    centre = point_box("(old.xmin + old.xmax) / 2", "(old.ymin + old.ymax) / 2")
    candidates = index.join(
        legacy_bboxes.select("old").dropna().distinct(),
        centre,
        f"level BETWEEN {finest_level} AND {coarsest_level}",
    )

    intersection = " * ".join(
        f"greatest(least(old.{axis}max, new.{axis}max) - greatest(old.{axis}min, new.{axis}min), 0D)"
        for axis in "xy"
    )
    best_matches = (
        candidates.withColumn(
            "overlap",
            expr(
                f"try_divide({intersection}, {_area('old')} + {_area('new')} - {intersection})"
            ),
        )
        .filter(col("overlap") >= MIN_OVERLAP)
        .groupBy("old")
        .agg(expr("min(struct(-overlap, building_id, overlap)) AS best"))
    )
    joined = deduplicate_by_id(legacy_bboxes).join(
        prepare_lookup_table(best_matches), "old", "left"
    )
    return joined.selectExpr("id AS legacy_id", "best.building_id", "best.overlap")


def match_legacy_buildings(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the matching current building, if any, for each building in the legacy release."""
    return match_by_bbox_iou(
        read_table(spark, data_dir, "buildings_legacy"),
        read_table(spark, data_dir, "buildings"),
    )
