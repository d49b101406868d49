"""Parquet schema discovery, and schema merging that never drops a field."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, udf
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_ALL_PARQUET_FILES = {"pathGlobFilter": "*.parquet", "recursiveFileLookup": True}


@dataclass
class SchemaMerge:
    """Merges schemas into a base schema, tracking the dotted paths of added fields and type conflicts."""

    schema: StructType
    added: set[str] = field(default_factory=set)
    conflicts: set[str] = field(default_factory=set)

    def include(self, schemas: Iterable[StructType]) -> SchemaMerge:
        for schema in schemas:
            self.schema = self._merge(self.schema, schema, "")
        return self

    def _merge(self, existing: DataType, incoming: DataType, path: str) -> DataType:
        match existing, incoming:
            case StructType(), StructType():
                return self._merge_fields(
                    existing, incoming, f"{path}." if path else ""
                )
            case ArrayType(), ArrayType():
                return ArrayType(
                    self._merge(existing.elementType, incoming.elementType, path)
                )
            case MapType(), MapType():
                key_type = self._merge(existing.keyType, incoming.keyType, path)
                return MapType(
                    key_type, self._merge(existing.valueType, incoming.valueType, path)
                )
        if existing != incoming:
            self.conflicts.add(path)
        return existing

    def _merge_fields(
        self, existing: StructType, incoming: StructType, prefix: str
    ) -> StructType:
        merged = {old_field.name.lower(): old_field for old_field in existing}
        for new_field in incoming:
            if old_field := merged.get(new_field.name.lower()):
                data_type = self._merge(
                    old_field.dataType, new_field.dataType, prefix + old_field.name
                )
                merged[new_field.name.lower()] = StructField(
                    old_field.name, data_type, metadata=old_field.metadata
                )
            else:
                merged[new_field.name.lower()] = StructField(
                    new_field.name, new_field.dataType
                )
                if not any(
                    prefix.startswith(f"{added_path}.") for added_path in self.added
                ):
                    self.added.add(prefix + new_field.name)
        return StructType(list(merged.values()))


def _read_merged_schema(spark: SparkSession, location: str) -> StructType | None:
    """Return the merged schema of Parquet files, or None if their types conflict. Footers are read on executors."""
    try:
        return spark.read.parquet(
            location, mergeSchema=True, **_ALL_PARQUET_FILES
        ).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        return None


def _read_footer_schema(file: str | bytes) -> str | None:
    """Return a file's footer schema as a string, given its URI or content, or None if Arrow can't open it."""
    try:
        footer = pq.read_metadata(
            quote(file, safe=":/@") if isinstance(file, str) else pa.BufferReader(file)
        )
    except (OSError, pa.ArrowException):
        return None
    return str(
        [
            (column.path, column.physical_type, str(column.logical_type))
            for column in footer.schema
        ]
    )


def _oldest_file_of_each_schema(spark: SparkSession, location: str) -> list[str]:
    """Return the path of the oldest file for each distinct schema.

    Executors read the footers, falling back to reading entire files on storage that only Spark can access.
    """
    files = spark.read.load(location, "binaryFile", **_ALL_PARQUET_FILES)
    for source_column in ("path", "content"):
        by_schema = files.groupBy(
            udf(_read_footer_schema, useArrow=True)(source_column).alias("columns")
        )
        schema_groups = by_schema.agg(
            F.min(struct("modificationTime", "path")).alias("oldest")
        ).collect()
        if all(row.columns for row in schema_groups):
            break
    return [file.path for file in sorted(row.oldest for row in schema_groups)]


def discover_schemas(spark: SparkSession, location: str) -> list[StructType]:
    """Return the schemas of the Parquet files under a location.

    The list is empty if there are no files. Otherwise it holds the merged schema or, if types
    conflict, each distinct schema, oldest first.
    """
    try:
        if (schema := _read_merged_schema(spark, location)) is not None:
            return [schema]
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return []
    return [
        spark.read.parquet(path).schema
        for path in _oldest_file_of_each_schema(spark, location)
    ]


def partition_columns(spark: SparkSession, location: str) -> list[str]:
    """Return the partition columns inferred from the ``name=value`` folders under a location."""
    return (
        spark.read.schema(StructType())
        .parquet(location, pathGlobFilter="*.parquet")
        .columns
    )


def read_with_merged_schema(
    spark: SparkSession, location: str, **options: str
) -> DataFrame:
    """Read Parquet files with schema merging, keeping partition values as strings.

    Spark would otherwise use one file's schema, and parse a partition such as ``tag=1.10`` as 1.1.
    """
    df = spark.read.parquet(location, mergeSchema=True, **options)
    if not (partition_by := partition_columns(spark, location)):
        return df
    fields = [
        (
            StructField(column.name, StringType())
            if column.name in partition_by
            else column
        )
        for column in df.schema
    ]
    return spark.read.schema(StructType(fields)).parquet(location, **options)
