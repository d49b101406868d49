"""Individual extract and load steps as standalone queries, for testing or benchmarking in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from terracut.functions.attributes import primary_category, primary_name
from terracut.functions.boxes import in_region
from terracut.model import BOUNDARIES, BUILDINGS, DEFAULT_RELEASE, release_time
from terracut.operators.features import (
    geometry_bytes,
    union_by_theme,
    with_source_labels,
)
from terracut.plans.release.saved_queries import PREVIEW_ROWS, row_count, theme_counts
from terracut.sources.folders import Location
from terracut.sources.parquet import write_parquet
from terracut.sources.release import read_extract, with_dataset_columns
from terracut.sources.scratch import scratch_folder
from terracut.sources.tables import register_external_tables, read_features, read_table
from terracut.sources.warehouse import INGESTED_AT, with_ingestion_time


def bbox_filter(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the id and bounding box of each feature that passes the extract's region filter."""
    return union_by_theme(
        read_features(spark, data_dir), lambda df: in_region(df).select("id", "bbox.*")
    )


def project_nested(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Select each place's name and category. The other nested fields are pruned from the scan."""
    return read_table(spark, data_dir, "places").select(
        "id", primary_name(), primary_category(), "confidence"
    )


def tag_source(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Label each boundary with its theme and type."""
    boundaries = read_table(spark, data_dir, "boundaries").select("id", "admin_level")
    return with_source_labels(boundaries, theme=BOUNDARIES.theme, type=BOUNDARIES.type)


def stamp_ingestion(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each building's update time and ingestion time, using the release date for the latter."""
    buildings = with_ingestion_time(
        read_table(spark, data_dir, "buildings"), release_time(DEFAULT_RELEASE)
    )
    return buildings.select("id", "update_time", col(INGESTED_AT).alias("ingested_at"))


def write_extract(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Write the region's boundaries as a raw extract, then read them back."""
    output_dir = scratch_folder(spark, "extracts")
    boundaries = with_dataset_columns(
        in_region(read_table(spark, data_dir, "boundaries")), BOUNDARIES
    )
    write_parquet(boundaries, output_dir, BOUNDARIES.file_name)
    extract = read_extract(spark, output_dir, BOUNDARIES)
    return extract.select(
        "id", "theme", "type", "admin_level", "maritime", geometry_bytes()
    )


def scan_table(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Read all buildings through the catalog, by database and table name."""
    table = register_external_tables(spark, data_dir, [BUILDINGS]).table(BUILDINGS.name)
    return table.select(
        "id", "height", "num_floors", "class", "provider", geometry_bytes()
    )


def count_table(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Count the rows in the buildings table."""
    return row_count(
        register_external_tables(spark, data_dir, [BUILDINGS]).table(BUILDINGS.name)
    )


def ensure_database(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Rerun database creation on a populated database and return row counts to show it is idempotent."""
    return theme_counts(register_external_tables(spark, data_dir).ensure()).drop(
        "position"
    )


def union_all(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Union the features of all themes, keeping duplicates."""
    return union_by_theme(
        read_features(spark, data_dir), lambda df: df.select("id", "update_time")
    )


def sort_desc(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Sort all features by geometry size in bytes, descending."""
    features = union_by_theme(
        read_features(spark, data_dir), lambda df: df.select("id", geometry_bytes())
    )
    return features.orderBy(desc("geometry_bytes"), "theme", "id")


def limit_rows(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the first 100 boundaries by id. Each task emits only its local top 100."""
    boundaries = read_table(spark, data_dir, "boundaries").select(
        "id", "admin_level", "maritime"
    )
    return boundaries.orderBy("id").limit(PREVIEW_ROWS)
