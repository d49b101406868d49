"""Prepare boundary lines for maps by clipping them to a region or simplifying them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from terracut.functions import planar
from terracut.functions.boxes import BBOX_FIELDS, region_bounds_sql
from terracut.functions.columns import with_struct_fields
from terracut.functions.lines import edges_to_line_wkb, simplified
from terracut.functions.shapes import IS_LINEAR, with_geometry_paths, with_geometry_bbox
from terracut.model import BOUNDARIES, DEFAULT_REGION, Region
from terracut.operators.features import deduplicate_by_id
from terracut.sources.catalog import quote
from terracut.sources.folders import Location
from terracut.sources.parquet import write_parquet
from terracut.sources.scratch import scratch_folder
from terracut.sources.tables import read_table


def clip_lines(boundaries: DataFrame, region: Region = DEFAULT_REGION) -> DataFrame:
    """Clip lines to the region (bounds inclusive), drop zero-length results, deduplicate by id and recompute bboxes.

    ``length_deg`` is the planar length before clipping and ``kept_deg`` the length after.
    """
    if region.crosses_antimeridian:
        raise ValueError("clip each side of the antimeridian as a region of its own")
    bounds = region_bounds_sql(region)
    edges = "flatten(paths.edges)"
    lines = with_geometry_paths(boundaries).filter(
        f"{IS_LINEAR} AND {planar.boxes_meet(BBOX_FIELDS, bounds)}"
    )
    clipped_edges = (
        f"filter({planar.clip(edges, bounds)}, edge -> {planar.has_length('edge')})"
    )
    intersecting = with_struct_fields(
        lines, expr(f"struct({clipped_edges} AS kept)")
    ).filter("size(kept) > 0")
    lengths = [
        f"{planar.length(edges)} AS length_deg",
        f"{planar.length('kept')} AS kept_deg",
    ]
    clipped_lines = intersecting.withColumn(
        "geometry", edges_to_line_wkb("kept")
    ).selectExpr(*map(quote, boundaries.columns), *lengths)
    return with_geometry_bbox(deduplicate_by_id(clipped_lines))


def simplify_lines(boundaries: DataFrame, tolerance_deg: float = 0.001) -> DataFrame:
    """Simplify lines with Douglas-Peucker, deduplicate by id, recompute bboxes and add ``positions_before``.

    Endpoints are preserved, so lines that share an endpoint stay connected.
    """
    lines = with_struct_fields(
        boundaries, simplified("geometry", tolerance_deg)
    ).filter("simplified IS NOT NULL")
    return with_geometry_bbox(
        deduplicate_by_id(
            lines.withColumn("geometry", col("simplified")).drop("simplified")
        )
    )


def clip_boundaries(
    spark: SparkSession,
    data_dir: Location,
    *,
    region: Region = DEFAULT_REGION,
    output: Location | None = None,
) -> DataFrame:
    """Write the boundaries clipped to the region and return their original and clipped lengths and new bboxes."""
    clipped_lines = clip_lines(read_table(spark, data_dir, "boundaries"), region)
    stored = write_parquet(
        clipped_lines, output or scratch_folder(spark, "clipped"), BOUNDARIES.file_name
    ).read()
    return stored.select("id", "length_deg", "kept_deg", "bbox.*")


def simplify_boundaries(
    spark: SparkSession, data_dir: Location, *, output: Location | None = None
) -> DataFrame:
    """Write simplified boundaries for small-scale maps and return their before/after vertex counts and new lengths."""
    simplified_lines = simplify_lines(read_table(spark, data_dir, "boundaries"))
    stored = write_parquet(
        simplified_lines,
        output or scratch_folder(spark, "simplified"),
        BOUNDARIES.file_name,
    ).read()
    length = f"{planar.length('flatten(paths.edges)')} AS length_deg"
    return with_geometry_paths(stored).selectExpr(
        "id", "positions_before", "positions AS positions_after", length
    )
