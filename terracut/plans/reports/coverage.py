"""Data coverage reports: boundary lengths, provider attribution and feature density per map tile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    lit,
    zeroifnull,
)

from terracut.functions.boxes import in_region
from terracut.functions.shapes import with_measures
from terracut.functions.tiles import with_tile
from terracut.model import BUILDINGS, DEFAULT_REGION, PLACES, Region
from terracut.operators.features import (
    get_bbox_centres,
    deduplicate_by_id,
    union_by_name,
    union_by_theme,
)
from terracut.sources.folders import Location
from terracut.sources.tables import read_table


def summarize_boundary_lengths(boundaries: DataFrame) -> DataFrame:
    """Aggregate boundary count and great-circle length by administrative level and maritime flag."""
    lengths = deduplicate_by_id(
        with_measures(boundaries), "admin_level", "maritime", "length_m"
    )
    return lengths.groupBy("admin_level", "maritime").agg(
        count("*").alias("boundary_count"),
        (zeroifnull(F.sum("length_m")) / 1000).alias("length_km"),
    )


def summarize_providers(features: DataFrame, providers: Column) -> DataFrame:
    """Return each provider's feature count, sole-provider feature count and update time range.

    Features without a provider are counted under the null provider.
    """
    deduplicated = deduplicate_by_id(
        features,
        array_distinct(array_compact(providers)).alias("providers"),
        "update_time",
    )
    is_sole_provider = expr("coalesce(array_size(providers), 0) <= 1").alias("sole")
    exploded = deduplicated.select(
        is_sole_provider, "update_time", "providers"
    ).withColumn("provider", explode_outer("providers"))
    return exploded.groupBy("provider").agg(
        count("*").alias("feature_count"),
        count_if("sole").alias("sole_count"),
        F.min("update_time").alias("oldest_update"),
        F.max("update_time").alias("newest_update"),
    )


def count_per_tile(layers: dict[str, DataFrame], max_zoom: int = 14) -> DataFrame:
    """Count each layer's features per tile, by bounding box centre, for zoom levels 0 to ``max_zoom``.

    Features are pre-aggregated at ``max_zoom``, so only the tile counts are exploded across zoom levels.
    """
    feature_tiles = union_by_name(
        with_tile(get_bbox_centres(features), max_zoom).select(
            "tile_x", "tile_y", lit(1).alias(name)
        )
        for name, features in layers.items()
    )
    totals = [zeroifnull(F.sum(name)).alias(name) for name in layers]
    pyramid = feature_tiles.groupBy("tile_x", "tile_y").agg(*totals)
    pyramid = pyramid.withColumn("zoom", expr(f"explode(sequence(0, {max_zoom}))"))
    tile_columns = (
        expr(f"shiftright({axis}, {max_zoom} - zoom) AS {axis}")
        for axis in ("tile_x", "tile_y")
    )
    return pyramid.groupBy("zoom", *tile_columns).agg(*totals)


def boundary_length_by_level(
    spark: SparkSession, data_dir: Location, *, region: Region = DEFAULT_REGION
) -> DataFrame:
    """Return the length of the region's boundaries by administrative level."""
    return summarize_boundary_lengths(
        in_region(read_table(spark, data_dir, "boundaries"), region)
    )


def source_attribution(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Report feature counts and data freshness per provider for places and buildings."""
    return union_by_theme(
        {
            PLACES: summarize_providers(
                read_table(spark, data_dir, "places"), col("sources.provider")
            ),
            BUILDINGS: summarize_providers(
                read_table(spark, data_dir, "buildings"), array("provider")
            ),
        }
    )


def tile_pyramid(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Count places and buildings per map tile at every zoom level, for density maps."""
    places, buildings = (
        read_table(spark, data_dir, name) for name in ("places", "buildings")
    )
    return count_per_tile({"place_count": places, "building_count": buildings})
