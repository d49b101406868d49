"""Diff consecutive releases and merge a new release into a stored table."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when

from terracut.functions.attributes import primary_category, primary_name
from terracut.functions.boxes import in_region
from terracut.model import (
    DEFAULT_REGION,
    DEFAULT_RELEASE,
    PLACES,
    PRIOR_RELEASE,
    Region,
    release_time,
)
from terracut.operators.features import (
    get_bbox_centres,
    deduplicate_by_id,
    union_by_name,
    with_source_labels,
)
from terracut.sources.folders import Location
from terracut.sources.tables import read_table
from terracut.sources.warehouse import (
    INGESTED_AT,
    Warehouse,
    create_warehouse,
    with_ingestion_time,
)

# Fields compared to detect whether a place has changed.
PLACE_COMPARISON_FIELDS = {
    "geometry": "geometry",
    "name": "names.primary",
    "category": "categories.primary",
    "confidence": "confidence",
}


def _comparison_struct(fields: Mapping[str, str]) -> Column:
    return struct(*(col(path).alias(name) for name, path in fields.items()))


def diff_releases(
    prior: DataFrame,
    current: DataFrame,
    fields: Mapping[str, str] = PLACE_COMPARISON_FIELDS,
) -> DataFrame:
    """Return the added, removed and changed ids, with a change flag for each compared field.

    Comparison is exact and null-safe: null equals null and NaN equals NaN.
    """
    before = deduplicate_by_id(prior, _comparison_struct(fields).alias("before"))
    after = deduplicate_by_id(current, _comparison_struct(fields).alias("after"))
    change_type = "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END"
    changed = before.join(after, "id", "full").filter("NOT before <=> after")
    flags = (
        f"change_type = 'changed' AND NOT before.{name} <=> after.{name} AS {name}_changed"
        for name in fields
    )
    return changed.withColumn("change_type", expr(change_type)).selectExpr(
        "id", "change_type", *flags
    )


def coverage_change(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Return each release's feature count and the relative growth per one-degree grid cell."""
    combined = union_by_name(
        [
            with_source_labels(get_bbox_centres(prior), release="prior"),
            with_source_labels(get_bbox_centres(current), release="current"),
        ]
    )
    cell_counts = combined.groupBy(
        expr("int(floor(lon)) AS cell_x"), expr("int(floor(lat)) AS cell_y")
    ).agg(
        expr("count_if(release = 'prior') AS prior_count"),
        expr("count_if(release = 'current') AS current_count"),
    )
    return cell_counts.withColumn(
        "growth", expr("try_divide(current_count - prior_count, prior_count)")
    )


def merge_into(
    warehouse: Warehouse,
    table_name: str,
    release: DataFrame,
    load_time: datetime | None = None,
    fields: Mapping[str, str] = PLACE_COMPARISON_FIELDS,
) -> DataFrame:
    """Atomically sync a stored table to the release's ids and values, and return it.

    A row keeps its ingestion time unless one of ``fields`` changed, so consumers can read incrementally.
    Schema evolution is additive: new columns and nested fields are added and existing ones are kept.
    """
    target = warehouse.table(table_name)
    target_only_cols = [
        column
        for column in target.columns
        if column not in (*release.columns, INGESTED_AT)
    ]
    before = deduplicate_by_id(
        target,
        _comparison_struct(fields).alias("_before"),
        col(INGESTED_AT).alias("_since"),
        *target_only_cols,
    )
    merged = with_ingestion_time(
        deduplicate_by_id(release).join(before, "id", "left"), load_time
    )
    ingested_at = when(
        col("_before").eqNullSafe(_comparison_struct(fields)), col("_since")
    ).otherwise(col(INGESTED_AT))
    merged = merged.withColumn(INGESTED_AT, ingested_at).drop("_before", "_since")
    return warehouse.replace(table_name, union_by_name([target.limit(0), merged]))


def release_diff(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the places that were added, removed or changed since the prior release."""
    return diff_releases(
        read_table(spark, data_dir, "places_prior"),
        read_table(spark, data_dir, "places"),
    )


def release_coverage_change(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Report where the new release gains or loses places, for review before it replaces the table."""
    return coverage_change(
        read_table(spark, data_dir, "places_prior"),
        read_table(spark, data_dir, "places"),
    )


def merge_release(
    spark: SparkSession,
    data_dir: Location,
    *,
    region: Region = DEFAULT_REGION,
    output: Location | None = None,
) -> DataFrame:
    """Load the region's places from the prior release, then merge in the new release."""
    warehouse = create_warehouse(spark, output)
    prior, current = (
        in_region(read_table(spark, data_dir, name), region)
        for name in ("places_prior", "places")
    )
    warehouse.replace(
        PLACES.name,
        with_ingestion_time(deduplicate_by_id(prior), release_time(PRIOR_RELEASE)),
    )
    table = merge_into(warehouse, PLACES.name, current, release_time(DEFAULT_RELEASE))
    return table.select(
        "id",
        primary_name(),
        primary_category(),
        "confidence",
        col(INGESTED_AT).alias("ingested_at"),
    )
