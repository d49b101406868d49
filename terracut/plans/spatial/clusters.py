"""Spatial clustering of features using connected components, with no limit on path length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, min_by

from terracut.functions.attributes import valid_confidence, primary_name
from terracut.functions.names import with_name_key
from terracut.functions.shapes import IS_LINEAR, with_geometry_paths
from terracut.operators.components import with_component
from terracut.operators.features import (
    POSITION_COLUMNS,
    get_bbox_centres,
    get_valid_points,
    union_by_name,
    with_source_labels,
)
from terracut.operators.joins import prepare_lookup_table
from terracut.operators.proximity import ProximityIndex
from terracut.sources.folders import Location
from terracut.sources.scratch import checkpoint, materialize
from terracut.sources.tables import read_table


def group_duplicate_places(places: DataFrame, radius_m: float = 50) -> DataFrame:
    """Transitively group nearby places with matching names, flagging the highest-confidence one as the survivor."""
    confidence = coalesce(valid_confidence(), lit(-1.0)).alias("trust")
    keyed_places = with_name_key(get_valid_points(places, primary_name(), confidence))
    named_places = checkpoint(keyed_places.filter("name_key != ''").drop("name"))

    index = ProximityIndex(named_places, radius_m, ["name_key"])
    components = prepare_lookup_table(
        index.chained(index.sites).selectExpr(*index.site_keys, "component AS group_id")
    )
    members = checkpoint(
        named_places.join(components, index.site_keys).select("id", "trust", "group_id")
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), expr("min(struct(-trust, id)).id AS survivor")
    )
    duplicates = members.join(
        prepare_lookup_table(groups.filter("group_size > 1")), "group_id"
    )
    return duplicates.selectExpr(
        "id", "group_id", "group_size", "id = survivor AS is_survivor"
    )


def _split_core_sites(
    index: ProximityIndex, min_neighbours: int
) -> tuple[DataFrame, DataFrame]:
    """Split sites into core and non-core. Cliques with enough places are core, so they skip the neighbour count."""
    dense, sparse = (
        index.sites.filter(f"clique_weight {operator} {min_neighbours}")
        for operator in (">=", "<")
    )
    is_core = (F.sum("other.weight") >= min_neighbours).alias("is_core")
    classified = checkpoint(
        index.close_pairs(sparse, index.sites).groupBy(sparse.columns).agg(is_core)
    )
    return union_by_name(
        [dense, classified.filter("is_core").drop("is_core")]
    ), classified.filter("NOT is_core")


def cluster_by_density(
    places: DataFrame, radius_m: float = 100, min_neighbours: int = 5
) -> DataFrame:
    """Run exact DBSCAN, giving each place with a valid point a ``role`` (core, border or noise) and ``cluster_id``.

    A cluster's id is its smallest core point id. Border points take the smallest cluster id within the radius.
    """
    points = checkpoint(get_valid_points(places))
    index = ProximityIndex(points, radius_m)
    core, non_core = _split_core_sites(index, min_neighbours)

    components = checkpoint(index.chained(core))
    cluster_ids = components.groupBy("component").agg(F.min("id").alias("cluster_id"))
    clustered = components.join(prepare_lookup_table(cluster_ids), "component")
    core_neighbours = index.close_pairs(non_core, clustered).groupBy(POSITION_COLUMNS)
    border = core_neighbours.agg(F.min("other.cluster_id").alias("cluster_id"))
    roles = union_by_name(
        [
            with_source_labels(clustered.select(border.columns), role="core"),
            with_source_labels(border, role="border"),
        ]
    )
    labelled_points = points.join(prepare_lookup_table(roles), POSITION_COLUMNS, "left")
    return labelled_points.selectExpr(
        "id", "coalesce(role, 'noise') AS role", "cluster_id"
    )


def find_settlements(
    buildings: DataFrame, cells_per_degree: int = 1000, min_buildings: int = 3
) -> DataFrame:
    """Find connected components of grid cells with at least ``min_buildings``, each identified by its first cell."""
    cell_columns = (
        expr(f"int(floor({cells_per_degree} * {axis})) AS {name}")
        for axis, name in (("lon", "x"), ("lat", "y"))
    )
    # Cell ids are column-major, so a settlement's minimum id is its first cell in (x, y) order.
    stride = 200 * cells_per_degree
    dense_cells = (
        get_bbox_centres(buildings)
        .groupBy(*cell_columns)
        .count()
        .filter(f"count >= {min_buildings}")
    )
    dense_cells = checkpoint(dense_cells.withColumn("cell", expr(f"{stride}L * x + y")))
    forward_neighbours_sql = f"explode(array(cell + 1, cell + {stride - 1}, cell + {stride}, cell + {stride + 1})) AS cell"
    edges = dense_cells.selectExpr("cell AS start", forward_neighbours_sql).join(
        dense_cells, "cell", "semi"
    )
    return (
        with_component(dense_cells, "cell", edges)
        .groupBy("component")
        .agg(
            min_by("x", "cell").alias("cell_x"),
            min_by("y", "cell").alias("cell_y"),
            count("*").alias("cell_count"),
            F.sum("count").alias("building_count"),
        )
        .drop("component")
    )


def find_boundary_networks(boundaries: DataFrame) -> DataFrame:
    """Group boundaries that share endpoints into networks and count each network's dangling endpoints."""
    lines = with_geometry_paths(boundaries.select("id", "geometry")).filter(IS_LINEAR)
    lines = lines.selectExpr(
        "id",
        "posexplode(filter(paths.edges, line -> size(line) > 0)) AS (number, line)",
    )
    first_segment = "line[0]"
    last_segment = "element_at(line, -1)"
    endpoints_sql = f"stack(2, 2 * number, {first_segment}.x1, {first_segment}.y1, 2 * number + 1, {last_segment}.x2, {last_segment}.y2) AS (end, x, y)"
    endpoints = checkpoint(lines.selectExpr("id", endpoints_sql).distinct())
    # Link each endpoint to the minimum id at its junction, so a high-degree junction yields a star graph, not all pairs.
    junctions = materialize(
        endpoints.groupBy("x", "y").agg(
            F.min("id").alias("hub"),
            count("*").alias("ends"),
            expr("count_if(end = 0) AS boundaries"),
        )
    )
    edges = endpoints.join(junctions.filter("ends > 1"), ["x", "y"]).select("id", "hub")
    return (
        with_component(junctions, "hub", edges)
        .groupBy(col("component").alias("network_id"))
        .agg(
            F.sum("boundaries").alias("boundary_count"),
            expr("count_if(ends = 1) AS loose_ends"),
        )
    )


def duplicate_place_groups(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find duplicate records of the same place under different ids and flag the one to keep."""
    return group_duplicate_places(read_table(spark, data_dir, "places"))


def place_density_clusters(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find commercial districts with DBSCAN, using a minimum of five places within 100 metres."""
    return cluster_by_density(read_table(spark, data_dir, "places"))


def built_up_areas(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find settlements: connected 0.001-degree grid cells with at least three buildings each."""
    return find_settlements(read_table(spark, data_dir, "buildings"))


def boundary_networks(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find connected boundary networks and count their dangling endpoints, which indicate gaps."""
    return find_boundary_networks(read_table(spark, data_dir, "boundaries"))
