"""Table maintenance from any later session: re-registration, rollback, compaction and version expiry."""

from __future__ import annotations

import logging
from datetime import datetime
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from terracut.operators.features import (
    union_by_name,
    with_source_labels,
    size_aggregates,
)
from terracut.sources.catalog import Database
from terracut.sources.folders import Location
from terracut.sources.parquet import TARGET_FILE_BYTES
from terracut.sources.warehouse import RETAINED_VERSIONS, Warehouse

log = logging.getLogger(__name__)


def reopen_database(
    spark: SparkSession, warehouse_location: Location, database_name: str
) -> Database:
    """Register a database's stored tables, each as of its last completed load. No files are modified."""
    return Warehouse(Database(spark, database_name), warehouse_location).reopen()


def roll_back(
    spark: SparkSession,
    warehouse_location: Location,
    database_name: str,
    table: str,
    moment: datetime,
) -> DataFrame:
    """Restore a table to its state as of ``moment``, using its stored versions."""
    return Warehouse(Database(spark, database_name), warehouse_location).roll_back(
        table, moment
    )


def expire(warehouse: Warehouse, table: str, keep_versions: int) -> None:
    """Expire all but a table's latest versions and log directories from other runs that can now be deleted."""
    for location in warehouse.retire_versions(table, keep_versions):
        log.warning("%s is no longer needed and can be deleted", location)


def list_data_files(warehouse: Warehouse, table: str, num_versions: int) -> DataFrame:
    """Scan a feature table's latest versions and return each data file's size, row count and geometry bytes."""
    states = islice(warehouse.history(table).states(), num_versions)
    file_columns = [
        "_metadata.file_path",
        col("_metadata.file_size").alias("file_bytes"),
    ]
    file_stats = union_by_name(
        with_source_labels(
            warehouse.read(table, state).groupBy(*file_columns).agg(*size_aggregates()),
            version=state.version,
        )
        for state in states
        if state.parts
    )
    file_number = (
        row_number().over(Window.partitionBy("version").orderBy("file_path")) - 1
    )
    return file_stats.select(
        "version",
        file_number.alias("file_no"),
        "file_bytes",
        "row_count",
        "geometry_bytes",
    )


def maintain(
    spark: SparkSession,
    warehouse_location: Location,
    database_name: str,
    table: str,
    keep_versions: int = RETAINED_VERSIONS,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact a table's small files, expire old versions and incomplete loads, and list the retained files."""
    warehouse = Warehouse(Database(spark, database_name), warehouse_location)
    warehouse.compact(table, target_bytes)
    expire(warehouse, table, keep_versions)
    return list_data_files(warehouse, table, keep_versions)
