"""Proximity queries: nearest competitors and services, and nearby places and boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from terracut.functions import planar
from terracut.functions.attributes import primary_category
from terracut.functions.shapes import IS_LINEAR, with_geometry_paths
from terracut.operators.features import (
    POSITION_COLUMNS,
    get_bbox_centres,
    get_valid_points,
    deduplicate_by_id,
)
from terracut.operators.grid import (
    CellIndex,
    along_edge,
    at_level,
    level_for,
    point_box,
)
from terracut.operators.joins import prepare_lookup_table
from terracut.operators.ordering import top_n_per_key
from terracut.operators.point_tree import nearest, count_within_distance
from terracut.sources.folders import Location
from terracut.sources.scratch import checkpoint, store_with_metrics
from terracut.sources.tables import read_table

# Each boundary edge is indexed at a grid level where it crosses at most roughly this many cells.
MAX_CELLS_ALONG_EDGE = 64


def find_nearest_competitors(
    places: DataFrame, k: int = 3, radius_m: float = 2000
) -> DataFrame:
    """Find the ``k`` nearest same-category neighbours of each place with a valid point, breaking ties by smallest id."""
    points = checkpoint(
        get_valid_points(
            places.filter("categories.primary IS NOT NULL"), primary_category()
        )
    )
    neighbours = nearest(points, points, k + 1, radius_m, ["category"]).filter(
        "target_id != id"
    )
    ranked = top_n_per_key(neighbours, ["id"], ["distance_m", "target_id"], k)
    return ranked.selectExpr(
        "id", "position", "target_id AS neighbour_id", "distance_m"
    )


def find_nearest_service(
    buildings: DataFrame, places: DataFrame, category: str
) -> DataFrame:
    """Find the nearest place in ``category`` to each building's centre, at any distance; null if none exists."""
    points = get_bbox_centres(buildings)
    services = get_valid_points(places.filter(col("categories.primary") == category))
    services, metrics = store_with_metrics(checkpoint, services, count=count("*"))
    if not metrics["count"]:
        return points.selectExpr(
            "id AS building_id",
            "string(NULL) AS place_id",
            "double(NULL) AS distance_m",
        )
    return nearest(points, services, 1).selectExpr(
        "id AS building_id", "target_id AS place_id", "distance_m"
    )


def count_nearby_places(
    buildings: DataFrame, places: DataFrame, radius_m: float = 250
) -> DataFrame:
    """Count the places and distinct categories within ``radius_m`` of each building's centre."""
    counts = count_within_distance(
        get_bbox_centres(buildings),
        get_valid_points(places, primary_category()),
        radius_m,
        "category",
    )
    return counts.selectExpr(
        "id AS building_id",
        "target_count AS place_count",
        "label_count AS category_count",
    )


def join_nearby_boundaries(
    places: DataFrame, boundaries: DataFrame, radius_deg: float = 0.001
) -> DataFrame:
    """Join each place with a valid point to every boundary line within a planar distance of ``radius_deg``."""
    lines = with_geometry_paths(
        deduplicate_by_id(boundaries, "admin_level", "geometry")
    ).filter(f"{IS_LINEAR} AND finite")
    edges = lines.selectExpr(
        "id AS boundary_id", "admin_level", "explode(flatten(paths.edges)) AS edge"
    )
    span_sql = "greatest(abs(edge.x2 - edge.x1), abs(edge.y2 - edge.y1))"
    edges = at_level(
        edges,
        level_for(f"greatest({span_sql} / {MAX_CELLS_ALONG_EDGE}, {2 * radius_deg}D)"),
    )
    index = CellIndex(along_edge(edges, "edge", f"{radius_deg}D"))

    points = checkpoint(get_valid_points(places))
    nearby_boundaries = (
        index.join(points.select(POSITION_COLUMNS).distinct(), point_box("lon", "lat"))
        .withColumn("distance", expr(planar.distance_to_edge("edge", "lon", "lat")))
        .filter(col("distance") <= radius_deg)
        .groupBy(*POSITION_COLUMNS, "boundary_id", "admin_level")
        .agg(expr("IF(min(distance) < 1e-9, 0D, min(distance)) AS distance_deg"))
    )
    pairs = points.join(prepare_lookup_table(nearby_boundaries), POSITION_COLUMNS)
    return pairs.selectExpr(
        "id AS place_id", "boundary_id", "admin_level", "distance_deg"
    )


def nearest_places(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find each place's three nearest competitors within two kilometres."""
    return find_nearest_competitors(read_table(spark, data_dir, "places"))


def nearest_pharmacy(
    spark: SparkSession, data_dir: Location, *, category: str = "pharmacy"
) -> DataFrame:
    """Find each building's nearest pharmacy, or place in another category, as a measure of accessibility."""
    return find_nearest_service(
        read_table(spark, data_dir, "buildings"),
        read_table(spark, data_dir, "places"),
        category,
    )


def places_around_buildings(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Count the places and distinct categories within 250 metres of each building."""
    return count_nearby_places(
        read_table(spark, data_dir, "buildings"), read_table(spark, data_dir, "places")
    )


def places_near_boundaries(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find places close enough to a boundary that their jurisdiction is ambiguous."""
    return join_nearby_boundaries(
        read_table(spark, data_dir, "places"), read_table(spark, data_dir, "boundaries")
    )
