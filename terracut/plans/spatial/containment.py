"""Point-in-polygon joins against buildings and administrative areas, and area hierarchy queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, zeroifnull

from terracut.functions.attributes import valid_height, primary_category
from terracut.operators.features import (
    POSITION_COLUMNS,
    get_bbox_centres,
    get_valid_points,
    deduplicate_by_id,
    union_by_name,
)
from terracut.operators.hierarchy import find_ancestors
from terracut.operators.joins import prepare_lookup_table
from terracut.operators.outlines import join_covering
from terracut.sources.folders import Location
from terracut.sources.scratch import checkpoint
from terracut.sources.tables import read_table


def join_to_buildings(places: DataFrame, buildings: DataFrame) -> DataFrame:
    """Left join places with a valid point to every building whose footprint covers them.

    Positions are deduplicated before the spatial join, so each is looked up only once.
    """
    points = checkpoint(
        get_valid_points(places, primary_category()).withColumnRenamed("id", "place_id")
    )
    footprints = deduplicate_by_id(buildings, "class", "geometry").withColumnRenamed(
        "id", "building_id"
    )
    building_lookup = prepare_lookup_table(
        join_covering(points.select(POSITION_COLUMNS).distinct(), footprints)
    )
    return points.join(building_lookup, POSITION_COLUMNS, "left").select(
        "place_id", "building_id", "category", "class"
    )


def assign_areas(places: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the covering area count, most specific area and country for each place with a valid point."""
    points = get_valid_points(places)
    area_polygons = areas.select(
        "area_id", "area_name", "admin_level", "country_code", "geometry"
    )
    # Add every place once with a null area so that unmatched places stay in the result.
    place_areas = union_by_name([join_covering(points, area_polygons), points])
    most_specific_area = expr("""
        min(IF(area_id IS NULL, NULL,
               struct(admin_level IS NULL AS unranked, -bigint(admin_level) AS rank, area_id, area_name, admin_level)))
    """)
    return (
        place_areas.groupBy("id")
        .agg(
            count("area_id").cast("int").alias("area_count"),
            most_specific_area.alias("area"),
            F.min("country_code").alias("country_code"),
        )
        .select(
            "id",
            "area_count",
            "area.area_id",
            "area.area_name",
            "area.admin_level",
            "country_code",
        )
    )


def summarize_areas(areas: DataFrame, buildings: DataFrame) -> DataFrame:
    """Aggregate building counts and valid height statistics per area, matching on bounding box centres."""
    points = get_bbox_centres(buildings, valid_height().alias("height"))
    stats = (
        join_covering(points, areas.select("area_id", "geometry"))
        .groupBy("area_id")
        .agg(
            count("*").alias("count"),
            avg("height").alias("mean_height"),
            F.max("height").alias("max_height"),
        )
    )
    return areas.join(stats, "area_id", "left").select(
        "area_id",
        "admin_level",
        zeroifnull("count").alias("building_count"),
        "mean_height",
        "max_height",
    )


def list_ancestors(areas: DataFrame) -> DataFrame:
    """Pair each area with itself and each of its ancestors. Traversal stops at a missing parent or a cycle."""
    ancestors = areas.selectExpr(
        "area_id AS ancestor",
        "admin_level AS ancestor_level",
        "area_name AS ancestor_name",
    )
    return (
        find_ancestors(areas, "area_id", "parent_id")
        .join(ancestors, "ancestor")
        .selectExpr(
            "node AS area_id",
            "ancestor AS ancestor_id",
            "depth",
            "ancestor_level",
            "ancestor_name",
        )
    )


def places_in_buildings(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find the buildings that cover each place. Points on the boundary match; points inside a hole don't."""
    return join_to_buildings(
        read_table(spark, data_dir, "places"), read_table(spark, data_dir, "buildings")
    )


def locate_places(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each place's country and most specific administrative area."""
    return assign_areas(
        read_table(spark, data_dir, "places"),
        read_table(spark, data_dir, "admin_areas"),
    )


def area_building_stats(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return building counts and height statistics for administrative areas at all levels."""
    return summarize_areas(
        read_table(spark, data_dir, "admin_areas"),
        read_table(spark, data_dir, "buildings"),
    )


def area_ancestors(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the closure table of (area, ancestor) pairs, for rolling metrics up to any level."""
    return list_ancestors(read_table(spark, data_dir, "admin_areas"))
