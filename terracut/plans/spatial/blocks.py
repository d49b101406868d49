"""Find intersecting building footprints and dissolve them into blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from terracut.functions.geometry_text import as_wkt
from terracut.operators.components import connected_components
from terracut.operators.features import deduplicate_by_id, union_by_name
from terracut.operators.outlines import outlines
from terracut.operators.overlaps import find_intersecting_pairs
from terracut.operators.overlay import union_polygons
from terracut.operators.piles import merge_stacked_polygons
from terracut.plans.quality.footprints import find_invalid_polygons
from terracut.sources.folders import Location
from terracut.sources.scratch import checkpoint, materialize
from terracut.sources.tables import read_table


def find_intersecting_footprints(buildings: DataFrame) -> DataFrame:
    """Return each pair of buildings whose footprints intersect, flagging pairs from the same provider."""
    return find_intersecting_pairs(
        deduplicate_by_id(buildings, "provider", "geometry")
    ).selectExpr(
        "least(a.id, b.id) AS id_a",
        "greatest(a.id, b.id) AS id_b",
        "coalesce(a.provider = b.provider, false) AS same_provider",
    )


def _merge_stacked_footprints(buildings: DataFrame) -> DataFrame:
    """Merge identical and stacked footprints, tracking ``building_count``, to avoid a quadratic number of pairs."""
    by_geometry = deduplicate_by_id(buildings, "geometry").groupBy("geometry")
    return merge_stacked_polygons(
        by_geometry.agg(F.min("id").alias("id"), count("*").alias("building_count")),
        "building_count",
    )


def _select_overlay_candidates(
    footprints: DataFrame, intersecting_pairs: DataFrame
) -> DataFrame:
    """Return footprints that intersect another or are invalid, with their ``block_id`` and decoded ``shape``."""
    components = connected_components(intersecting_pairs).toDF("id", "block_id")
    invalid_footprints = find_invalid_polygons(footprints).selectExpr(
        "id", "id AS block_id"
    )
    blocks = (
        components.union(invalid_footprints)
        .groupBy("id")
        .agg(F.min("block_id").alias("block_id"))
    )
    shape = struct("id", "xmin", "ymin", "edges").alias("shape")
    return outlines(footprints.join(blocks, "id")).select(
        "id", "block_id", "building_count", shape
    )


def _build_overlay_pairs(
    candidates: DataFrame, intersecting_pairs: DataFrame
) -> DataFrame:
    """Pair each candidate's shape ``a`` with every shape ``b`` that it intersects, including itself."""
    id_pairs = union_by_name(
        [
            intersecting_pairs,
            intersecting_pairs.selectExpr("other AS id", "id AS other"),
            candidates.selectExpr("id", "id AS other"),
        ]
    )
    other_shapes = candidates.selectExpr("id AS other", "shape AS b")
    return id_pairs.join(candidates.withColumnRenamed("shape", "a"), "id").join(
        other_shapes, "other"
    )


def dissolve_into_blocks(buildings: DataFrame) -> DataFrame:
    """Dissolve each connected component of overlapping or touching footprints into one geometry.

    Returns ``block_id`` (the block's smallest id), ``building_count`` and ``geometry``,
    which is null if the block has no area. Buildings without a polygon are excluded. Most buildings
    are isolated and keep their footprint; only the rest go through the polygon overlay.
    """
    footprints = _merge_stacked_footprints(buildings)
    intersecting_pairs = materialize(
        find_intersecting_pairs(footprints.select("id", "geometry")).selectExpr(
            "a.id", "b.id AS other"
        )
    )
    candidates = checkpoint(_select_overlay_candidates(footprints, intersecting_pairs))

    counts = candidates.groupBy("block_id").agg(
        F.sum("building_count").alias("building_count")
    )
    dissolved = counts.join(
        union_polygons(
            _build_overlay_pairs(candidates, intersecting_pairs), ["block_id"]
        ),
        "block_id",
        "left",
    )
    isolated = footprints.join(candidates, "id", "anti")
    return union_by_name(
        [dissolved, isolated.selectExpr("id AS block_id", "building_count", "geometry")]
    )


def overlapping_footprints(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return pairs of buildings whose footprints overlap or touch, as potential duplicates."""
    return find_intersecting_footprints(read_table(spark, data_dir, "buildings"))


def dissolve_footprints(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the dissolved geometry of each block of buildings as WKT."""
    blocks = dissolve_into_blocks(read_table(spark, data_dir, "buildings"))
    return blocks.select(
        "block_id", "building_count", as_wkt("geometry").alias("wkt_geom")
    )
