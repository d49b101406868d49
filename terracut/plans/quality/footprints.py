"""Detect building footprints with invalid rings and rebuild them as valid polygons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, expr, struct

from terracut.functions import planar
from terracut.functions.geometry_text import as_wkt
from terracut.functions.shapes import IS_POLYGONAL, with_geometry_paths
from terracut.functions.wkb import HOLE
from terracut.model import BUILDINGS
from terracut.operators.features import deduplicate_by_id
from terracut.operators.outlines import outlines
from terracut.operators.overlay import union_polygons
from terracut.sources.folders import Location
from terracut.sources.scratch import materialize
from terracut.sources.tables import read_table
from terracut.sources.warehouse import create_warehouse, with_ingestion_time

FAULT_TYPES = ("unclosed", "degenerate", "crossing", "stray_hole")


def find_invalid_polygons(buildings: DataFrame) -> DataFrame:
    """Return the ``id`` and ``geometry`` of each invalid polygon or multipolygon, with a flag per fault type.

    Only invalid rows are shuffled. Footprints with many vertices are split into vertical strips
    for the self-intersection check, so that each edge is compared only with nearby edges.
    """
    shell = "paths[hole.part].edges"
    within_shell = f"forall(hole.edges, corner -> {planar.covers(shell, 'corner.x1', 'corner.y1')})"
    flagged = (
        with_geometry_paths(buildings.select("id", "geometry"))
        .filter(IS_POLYGONAL)
        .selectExpr(
            "id",
            "geometry",
            "xmin",
            "xmax",
            "flatten(paths.edges) AS edges",
            "greatest(int(sqrt(positions) / 4), 1) AS strips",
            "exists(paths, ring -> NOT ring.closed) AS unclosed",
            f"exists(paths, ring -> {planar.is_degenerate('ring.edges')}) AS degenerate",
            f"exists(paths, hole -> hole.role = {HOLE} AND NOT {within_shell}) AS stray_hole",
        )
    )
    west, _, east, _ = planar.edge_box("e")
    strip_width = "((xmax - xmin) / strips)"
    in_strip = f"{east} >= xmin + strip * {strip_width} AND {west} <= xmin + (strip + 1) * {strip_width}"
    edge_pairs = (
        flagged.withColumn("strip", expr("explode(sequence(0, strips - 1))"))
        .withColumn(
            "edges", expr(f"IF(strips = 1, edges, filter(edges, e -> {in_strip}))")
        )
        .selectExpr("*", "posexplode_outer(edges) AS (i, a)")
        .selectExpr("*", "posexplode_outer(edges) AS (j, b)")
        .withColumn(
            "crossing",
            expr(f"coalesce(i < j AND {planar.edges_cross('a', 'b')}, false)"),
        )
    )
    violations = edge_pairs.filter(
        "crossing OR (unclosed OR degenerate OR stray_hole) AND coalesce(i + j, 0) = 0"
    )
    return violations.groupBy("id", "geometry").agg(
        *(bool_or(fault).alias(fault) for fault in FAULT_TYPES)
    )


def with_valid_footprints(buildings: DataFrame) -> DataFrame:
    """Deduplicate buildings, rebuild invalid footprints and record the outcome in ``repair``.

    A repaired polygon covers the same area under the even-odd rule: rings are closed, a bow tie is
    split in two and a hole outside its shell becomes a separate part ('rebuilt'). A zero-area
    footprint becomes null, and the building keeps its bounding box and attributes ('collapsed').
    All other rows are 'unchanged'.
    """
    invalid_polygons = materialize(
        find_invalid_polygons(buildings).select("id", "geometry")
    )
    polygon = struct("id", "edges")
    rebuilt = union_polygons(
        outlines(invalid_polygons).select("id", polygon.alias("a"), polygon.alias("b")),
        ["id"],
    )
    repairs = (
        invalid_polygons.select("id")
        .join(rebuilt, "id", "left")
        .select("id", struct("geometry").alias("_new"))
    )
    return (
        deduplicate_by_id(buildings)
        .join(repairs, "id", "left")
        .withColumns(
            {
                "geometry": expr("IF(_new IS NULL, geometry, _new.geometry)"),
                "repair": expr(
                    "IF(_new IS NULL, 'unchanged', IF(_new.geometry IS NULL, 'collapsed', 'rebuilt'))"
                ),
            }
        )
        .drop("_new")
    )


def check_footprints(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return buildings with unclosed, degenerate or crossing rings, or a hole outside its shell."""
    return find_invalid_polygons(read_table(spark, data_dir, "buildings")).drop(
        "geometry"
    )


def repair_footprints(
    spark: SparkSession, data_dir: Location, *, output: Location | None = None
) -> DataFrame:
    """Reload the buildings table with valid footprints, and return each building's repair status and WKT."""
    repaired = with_valid_footprints(read_table(spark, data_dir, "buildings"))
    table = create_warehouse(spark, output).replace(
        BUILDINGS.name, with_ingestion_time(repaired)
    )
    return table.select(
        "id", "repair", as_wkt("geometry", null_if_unreadable=True).alias("wkt_geom")
    )
