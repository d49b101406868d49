"""Discover Parquet datasets under a prefix and maintain a catalog table for each.

A crawl only adds tables, columns, nested fields and partitions. It never rewrites data files, and
it reports type conflicts and missing data instead of acting on them.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from terracut.model import naming_failures
from terracut.session import run_concurrently, create_local_dataframe
from terracut.sources.catalog import Database
from terracut.sources.folders import Location, any_within, exists, join, list_names
from terracut.sources.schemas import SchemaMerge, partition_columns, discover_schemas

log = logging.getLogger(__name__)

# Crawled and loaded tables share a database, so crawled table names get this prefix.
RAW_PREFIX = "raw_"


@dataclass(frozen=True)
class CrawlResult:
    """The result of crawling one table.

    ``status`` is created, vanished, conflict, updated or unchanged. ``fields`` holds the dotted paths
    of the conflicting fields, or of the outermost added fields.
    """

    table_name: str
    status: str
    column_count: int
    fields: tuple[str, ...] = ()


@dataclass(frozen=True)
class _ParquetMetadata:
    location: str
    schemas: list[StructType]
    partition_by: list[str]


def raw_table_name(entry: str) -> str:
    """Return the raw table name for a file or folder under the prefix."""
    return RAW_PREFIX + re.sub(
        r"[^a-z0-9_]", "_", entry.removesuffix(".parquet").lower()
    )


def _inspect_files(spark: SparkSession, location: str) -> _ParquetMetadata | None:
    """Return the Parquet schemas and partition columns at a location, or None if it has no Parquet files."""
    schemas = discover_schemas(spark, location)
    return (
        _ParquetMetadata(location, schemas, partition_columns(spark, location))
        if schemas
        else None
    )


def _drop_fields(schema: StructType, names: Iterable[str]) -> StructType:
    excluded_names = {name.lower() for name in names}
    return StructType(
        [column for column in schema if column.name.lower() not in excluded_names]
    )


def _create_table(
    database: Database, table: str, files: _ParquetMetadata
) -> CrawlResult:
    merge = SchemaMerge(StructType()).include(files.schemas)
    if merge.conflicts:
        log.warning(
            "%s takes the types of its oldest files for %s",
            table,
            sorted(merge.conflicts),
        )
    # Keep partition values as strings: type inference would turn a tag such as 1.10 into 1.1.
    partition_fields = [StructField(name, StringType()) for name in files.partition_by]
    schema = StructType(
        [*_drop_fields(merge.schema, files.partition_by), *partition_fields]
    )
    database.register(table, files.location, schema, files.partition_by)
    return CrawlResult(table, "created", len(schema))


def _is_table_in_folder(database: Database, table: str, folder: Location) -> bool:
    return any_within(
        database.spark, [database.describe(table).get("location", "")], folder
    )


def _update_table(
    database: Database, table: str, files: _ParquetMetadata
) -> CrawlResult:
    if not _is_table_in_folder(database, table, files.location):
        raise ValueError(f"the table {table} already exists over other data")
    existing_schema = database.schema(table)
    partition_by = database.describe(table).get("partition_columns", [])
    merge = SchemaMerge(existing_schema).include(
        _drop_fields(schema, partition_by) for schema in files.schemas
    )
    if conflicts := merge.conflicts | (set(partition_by) ^ set(files.partition_by)):
        return CrawlResult(
            table, "conflict", len(existing_schema), tuple(sorted(conflicts))
        )
    if not merge.added:
        return CrawlResult(table, "unchanged", len(existing_schema))
    database.widen(table, _drop_fields(merge.schema, partition_by))
    return CrawlResult(table, "updated", len(merge.schema), tuple(sorted(merge.added)))


def _register(database: Database, table: str, files: _ParquetMetadata) -> CrawlResult:
    result = (_update_table if database.has_table(table) else _create_table)(
        database, table, files
    )
    catalog = database.spark.catalog
    if files.partition_by and result.status != "conflict":
        catalog.recoverPartitions(database.identifier(table))
    catalog.refreshTable(database.identifier(table))
    return result


def crawl(
    spark: SparkSession, prefix: Location, database_name: str
) -> list[CrawlResult]:
    """Create or update a ``raw_<name>`` table for each Parquet file or folder under the prefix."""
    database = Database(spark, database_name).ensure()
    entries = list_names(spark, prefix) if exists(spark, prefix) else []
    results = {}
    for entry, files in run_concurrently(
        spark, lambda name: _inspect_files(spark, join(prefix, name)), entries
    ).items():
        if files:
            with naming_failures("crawl", entry):
                results[raw_table_name(entry)] = _register(
                    database, raw_table_name(entry), files
                )

    for (table,) in database.tables().collect():
        if (
            table.startswith(RAW_PREFIX)
            and table not in results
            and _is_table_in_folder(database, table, prefix)
        ):
            results[table] = CrawlResult(table, "vanished", len(database.schema(table)))
    for result in results.values():
        log.log(
            (
                logging.WARNING
                if result.status in ("vanished", "conflict")
                else logging.INFO
            ),
            "%s",
            result,
        )
    return [results[table] for table in sorted(results)]


def build_change_log(spark: SparkSession, results: Iterable[CrawlResult]) -> DataFrame:
    """Convert crawl results to a DataFrame."""
    rows = [
        (result.table_name, result.status, ",".join(result.fields), result.column_count)
        for result in results
    ]
    return create_local_dataframe(
        spark, rows, "table_name string, status string, fields string, column_count int"
    )
