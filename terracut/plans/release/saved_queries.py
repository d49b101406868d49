"""Saved queries that report the contents, schemas and row counts of a loaded database's tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, count, desc, inline, lit, row_number, struct

from terracut.functions.attributes import primary_category, primary_name
from terracut.functions.columns import with_struct_fields
from terracut.functions.geometry_text import as_wkt
from terracut.model import BUILDINGS, PLACES, DatasetSelection, resolve_datasets
from terracut.operators.features import (
    union_by_name,
    union_by_theme,
    with_source_labels,
)
from terracut.sources.catalog import Database
from terracut.sources.folders import Location
from terracut.sources.results import write_result
from terracut.sources.scratch import scratch_folder
from terracut.sources.tables import register_external_tables, read_features, read_table

PREVIEW_ROWS = 100


def wkt_geom() -> Column:
    """Convert geometry to WKT for reports. Unreadable geometry becomes null so it can't fail the query."""
    return as_wkt("geometry", null_if_unreadable=True).alias("wkt_geom")


def _preview(
    table: DataFrame, columns: list[Column | str], rows: int, repeatable: bool
) -> DataFrame:
    preview = table.select(*columns, "geometry")
    preview = (preview.orderBy("id") if repeatable else preview).limit(rows)
    return with_struct_fields(preview, struct(wkt_geom())).drop("geometry")


def places_preview(
    database: Database, rows: int = PREVIEW_ROWS, repeatable: bool = True
) -> DataFrame:
    """Preview places with WKT geometry: the first rows by id if ``repeatable``, otherwise arbitrary rows."""
    columns = ["id", primary_name(), primary_category(), "confidence"]
    return _preview(database.table(PLACES.name), columns, rows, repeatable)


def buildings_preview(
    database: Database, rows: int = PREVIEW_ROWS, repeatable: bool = True
) -> DataFrame:
    """Preview buildings with WKT geometry: the first rows by id if ``repeatable``, otherwise arbitrary rows."""
    return _preview(
        database.table(BUILDINGS.name),
        ["id", "height", "num_floors", "class"],
        rows,
        repeatable,
    )


def rank_by_count(themes: DataFrame, count_column: str) -> DataFrame:
    """Sort a per-dataset report by ``count_column`` descending and add the row number as ``position``."""
    position = row_number().over(Window.orderBy(desc(count_column), "theme"))
    return themes.withColumn("position", position).orderBy(desc(count_column), "theme")


def row_count(table: DataFrame) -> DataFrame:
    """Count rows without reading any columns. Returns one row, even for an empty table."""
    return table.agg(count("*").alias("row_count"))


def theme_counts(database: Database, datasets: DatasetSelection = None) -> DataFrame:
    """Return the ``theme``, ``row_count`` and ``position`` of each dataset's table, largest first."""
    tables = {
        dataset: database.table(dataset.name) for dataset in resolve_datasets(datasets)
    }
    return rank_by_count(union_by_theme(tables, row_count), "row_count")


def list_table_columns(database: Database, tables: Iterable[str]) -> DataFrame:
    """List each table's columns from the catalog, along with the table's ``row_count``."""

    def describe_table(table: str) -> DataFrame:
        columns = [
            struct(
                lit(field.name).alias("column_name"),
                lit(position).alias("position"),
                lit(field.dataType.simpleString()).alias("data_type"),
            )
            for position, field in enumerate(database.schema(table), 1)
        ]
        column_metadata = row_count(database.table(table)).select(
            inline(array(columns)), "row_count"
        )
        return with_source_labels(column_metadata, table_name=table)

    return union_by_name(map(describe_table, tables))


def preview_places(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the first 100 places by id, with geometry as WKT."""
    return places_preview(register_external_tables(spark, data_dir, [PLACES]))


def preview_buildings(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the first 100 buildings by id, with geometry as WKT."""
    return buildings_preview(register_external_tables(spark, data_dir, [BUILDINGS]))


def count_by_theme(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the row count of each table, largest first."""
    return theme_counts(register_external_tables(spark, data_dir))


def render_geometry(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each feature's geometry as WKT, or null if it is missing or unreadable."""
    return union_by_theme(
        read_features(spark, data_dir),
        lambda features: features.select("id", wkt_geom()),
    )


def save_result(
    spark: SparkSession, data_dir: Location, *, output: Location | None = None
) -> DataFrame:
    """Write each place's name, category and confidence to CSV, then read the result back."""
    result = read_table(spark, data_dir, "places").select(
        "id", primary_name(), primary_category(), "confidence"
    )
    return write_result(
        result, output or scratch_folder(spark, "results"), "places"
    ).read()
