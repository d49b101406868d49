"""Helpers for managing a Spark catalog database and its tables."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from terracut.sources.folders import Location, child, to_qualified_uri


def quote(*names: str) -> str:
    """Build a multipart SQL identifier, quoting and escaping each part."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def _location_clause(spark: SparkSession, location: Location) -> str:
    return (
        "LOCATION '"
        + to_qualified_uri(spark, location).replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )


class Database:
    """A database in the given catalog, or in the session's current catalog by default."""

    def __init__(self, spark: SparkSession, name: str, catalog: str | None = None):
        self.spark = spark
        self.name = name
        self.catalog = catalog

    def identifier(self, table: str | None = None) -> str:
        """Return the quoted SQL identifier of the database or one of its tables."""
        return quote(*filter(None, (self.catalog, self.name, table)))

    def companion(self, suffix: str) -> Database:
        """Return a separate database for auxiliary tables, to keep them out of this database's table listing."""
        return Database(self.spark, f"{self.name}__{suffix}", self.catalog)

    def ensure(self, parent_dir: Location | None = None) -> Database:
        """Create the database if it doesn't exist, under ``parent_dir`` or at the catalog's default location."""
        location_sql = (
            _location_clause(self.spark, child(parent_dir, self.name))
            if parent_dir
            else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.identifier()} {location_sql}"
        )
        return self

    def tables(self) -> DataFrame:
        """List each table's ``table_name``. Temporary views are excluded because they belong to no database."""
        tables = self.spark.sql(f"SHOW TABLES IN {self.identifier()}")
        return tables.filter("NOT isTemporary").select(
            col("tableName").alias("table_name")
        )

    def has_table(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.identifier(table))

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.identifier(table))

    def register(
        self,
        table: str,
        location: Location,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Create an external table over existing Parquet files."""
        if partition_by:
            options_sql = f"OPTIONS (pathGlobFilter '*.parquet') PARTITIONED BY ({', '.join(map(quote, partition_by))})"
        else:
            options_sql = (
                "OPTIONS (pathGlobFilter '*.parquet', recursiveFileLookup true)"
            )
        location_sql = _location_clause(self.spark, location)
        self.spark.sql(
            f"CREATE TABLE {self.identifier(table)} ({schema.toDDL()}) USING parquet {options_sql} {location_sql}"
        )

    def describe(self, table: str) -> dict:
        """Return a table's catalog metadata, with keys such as ``location`` and ``partition_columns``."""
        return json.loads(
            self.spark.sql(
                f"DESCRIBE EXTENDED {self.identifier(table)} AS JSON"
            ).first()[0]
        )

    def schema(self, table: str) -> StructType:
        return self.table(table).schema

    def widen(self, table: str, schema: StructType) -> None:
        """Evolve a table's schema in place to add columns or nested fields. ``schema`` excludes partition columns."""
        # ALTER TABLE can't add a nested field to a Parquet table, so call the underlying session catalog directly.
        jvm_session = self.spark._jsparkSession
        session_state = jvm_session.sessionState()
        identifier = session_state.sqlParser().parseTableIdentifier(
            quote(self.name, table)
        )
        session_state.catalog().alterTableDataSchema(
            identifier, jvm_session.parseDataType(schema.json())
        )

    def define_view(self, name: str, query: str) -> None:
        """Create a view, or alter it in a single catalog update. ``OR REPLACE`` would drop it first."""
        command = "ALTER" if self.has_table(name) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.identifier(name)} AS {query}")
