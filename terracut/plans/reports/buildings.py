"""Building reports. Exact medians and ranks are computed without moving a whole class into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    percentile_approx,
)

from terracut.functions.attributes import valid_floors, valid_height
from terracut.functions.boxes import in_region
from terracut.functions.shapes import with_measures
from terracut.model import DEFAULT_REGION, Region
from terracut.operators.features import deduplicate_by_id
from terracut.operators.joins import prepare_lookup_table, null_safe_join
from terracut.operators.ordering import (
    weighted_medians,
    number_rows,
    with_exclusive_running_total,
)
from terracut.sources.folders import Location
from terracut.sources.scratch import checkpoint
from terracut.sources.tables import read_table

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _filter_plausible_heights(buildings: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_by_id(
        buildings.filter(valid_height().isNotNull()), *columns, "height"
    )


def summarize_classes(buildings: DataFrame) -> DataFrame:
    """Aggregate building counts and valid height and floor statistics by class, including the null class."""
    deduplicated = deduplicate_by_id(
        buildings,
        "class",
        valid_height().alias("height"),
        valid_floors().alias("floors"),
    )
    height_histogram = checkpoint(
        deduplicated.groupBy("class", "height").agg(
            count("*").alias("buildings"),
            F.sum("floors").alias("floors"),
            count("floors").alias("with_floors"),
        )
    )
    measured_count_sql = "sum(IF(height IS NULL, 0, buildings))"
    class_stats = height_histogram.groupBy("class").agg(
        expr("sum(buildings) AS building_count"),
        expr(f"{measured_count_sql} AS measured_count"),
        expr(
            f"try_divide(sum(height * buildings), {measured_count_sql}) AS mean_height"
        ),
        expr("max(height) AS max_height"),
        expr("try_divide(sum(floors), sum(with_floors)) AS mean_floors"),
    )
    medians = weighted_medians(
        height_histogram.filter("height IS NOT NULL"), ["class"], "height", "buildings"
    )
    return null_safe_join(class_stats, medians, ["class"], "left").selectExpr(
        "class",
        "building_count",
        "measured_count",
        "mean_height",
        "(lower_median + upper_median) / 2 AS median_height",
        "max_height",
        "mean_floors",
    )


def rank_by_height(buildings: DataFrame) -> DataFrame:
    """Rank buildings with a valid height, tallest first, adding an overall ``position`` and a ``class_rank``.

    Buildings with the same class and height tie, so ranks are derived from counts per (class, height).
    """
    valid_buildings = checkpoint(_filter_plausible_heights(buildings, "class"))
    height_counts = valid_buildings.groupBy("class", "height").count()
    ranks = prepare_lookup_table(
        with_exclusive_running_total(
            height_counts, ["class"], [desc("height")], "count", "taller"
        ).drop("count")
    )
    ranked, _ = number_rows(
        null_safe_join(valid_buildings, ranks, ["class", "height"]),
        [desc("height"), "id"],
        "before",
    )
    return ranked.selectExpr(
        "id", "class", "height", "before + 1 AS position", "taller + 1 AS class_rank"
    )


def height_quantiles(
    buildings: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of valid heights per provider, using mergeable sketches."""
    fractions = [percentile / 100 for percentile in percentiles]
    by_provider = _filter_plausible_heights(buildings, "provider").groupBy("provider")
    by_provider = by_provider.agg(
        count("*").alias("measured_count"),
        percentile_approx("height", fractions, QUANTILE_ACCURACY).alias("height"),
    )
    quantiles = inline(arrays_zip(lit(list(percentiles)).alias("pct"), "height"))
    exploded = by_provider.select("provider", "measured_count", quantiles)
    return exploded.select("provider", "pct", "measured_count", "height")


def compute_footprint_sizes(buildings: DataFrame) -> DataFrame:
    """Compute each building's footprint area, perimeter and floor area without shuffling the geometry."""
    floor_area = (col("area_m2") * valid_floors()).alias("floor_area_m2")
    return deduplicate_by_id(
        with_measures(buildings), "area_m2", "perimeter_m", floor_area
    )


def buildings_by_class(
    spark: SparkSession, data_dir: Location, *, region: Region = DEFAULT_REGION
) -> DataFrame:
    """Summarize the region's buildings by class."""
    return summarize_classes(
        in_region(read_table(spark, data_dir, "buildings"), region)
    )


def rank_buildings_by_height(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Rank all buildings with a valid height, tallest first, both overall and within their class."""
    return rank_by_height(read_table(spark, data_dir, "buildings"))


def approx_height_quantiles(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the height distribution per provider, to help detect providers that use different units."""
    return height_quantiles(read_table(spark, data_dir, "buildings"))


def measure_footprints(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each building's footprint area, perimeter and estimated floor area."""
    return compute_footprint_sizes(read_table(spark, data_dir, "buildings"))
