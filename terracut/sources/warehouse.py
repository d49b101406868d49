"""Versioned tables that commit atomically and can be reopened from their files alone."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timezone
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit, struct
from pyspark.sql.types import StructType

from terracut.model import Dataset
from terracut.sources.catalog import Database
from terracut.sources.folders import (
    Location,
    OwnedPath,
    child,
    exists,
    join,
    list_names,
    to_qualified_uri,
    size_in_bytes,
    unique_name,
)
from terracut.sources.history import VersionLog, TablePart, TableSnapshot
from terracut.sources.parquet import (
    COMPRESSION,
    TARGET_FILE_BYTES,
    coalesce_to_target_size,
    write_concurrently,
    write_files,
)
from terracut.sources.scratch import scratch_folder

INGESTED_AT = "_ingested_at"

# Jobs that update a table repeatedly retain this many versions for in-flight queries.
RETAINED_VERSIONS = 10

# Appended parts are compacted once this many of the newest are of a similar size.
PARTS_TO_MERGE = 4

# Tables written by a streaming file sink have Spark's metadata log in this folder instead of a version log.
_SINK_LOG = "_spark_metadata"


def with_ingestion_time(df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Set ``_ingested_at`` to the same value in every row: ``load_time`` if given, otherwise the write time."""
    return df.withColumn(
        INGESTED_AT, lit(load_time) if load_time else current_timestamp()
    )


def _count_parts_to_compact(parts: Sequence[TablePart]) -> int:
    """Return how many of the newest parts to compact. Older parts are only rewritten into one at least 50% larger."""
    count, total_bytes = 1, parts[-1].size
    while count < len(parts) and parts[-count - 1].size <= 2 * total_bytes:
        count, total_bytes = count + 1, total_bytes + parts[-count - 1].size
    return count if count >= PARTS_TO_MERGE else 0


class Warehouse:
    """A database's tables, stored as zstd Parquet under ``location``. Each table supports one writer at a time.

    Overwriting a plain Parquet table loses data if the write fails. Instead, data is written to new
    folders and becomes current only once committed to the table's ``VersionLog``. The catalog entry is
    a view over that snapshot. In-flight queries finish on the version they started with.
    """

    def __init__(self, database: Database, location: Location):
        self.spark = database.spark
        self.database = database
        self.location = to_qualified_uri(self.spark, location)
        self._versions = database.companion("versions")

    def table(self, name: str) -> DataFrame:
        return self.database.table(name)

    def companion(self, purpose: str) -> Warehouse:
        """Return a warehouse for a job's auxiliary tables."""
        return Warehouse(self.database.companion(purpose), self.location)

    def folder(self, name: str) -> str:
        """Return the table's storage folder."""
        return child(join(self.location, self.database.name), name)

    def history(self, name: str) -> VersionLog:
        return VersionLog(self.spark, self.folder(name))

    def state(self, name: str) -> TableSnapshot:
        """Return the table's current snapshot. Raise ValueError if the table doesn't exist."""
        if (snapshot := self.history(name).current()) is None:
            raise ValueError(f"there is no table at {self.folder(name)}")
        return snapshot

    def _location(self, name: str, part: TablePart) -> str:
        return part.location or join(self.folder(name), part.name)

    def read(self, name: str, snapshot: TableSnapshot) -> DataFrame:
        """Read a stored snapshot of the table."""
        if snapshot.query:
            raise ValueError(
                f"{name} is a view of other tables and has no stored states"
            )
        return self.spark.read.schema(snapshot.schema).parquet(
            *(self._location(name, part) for part in snapshot.parts)
        )

    def _register(self, name: str, snapshot: TableSnapshot) -> DataFrame:
        self._versions.ensure(self.location)
        for part in snapshot.parts:
            if not self._versions.has_table(part.name):
                self._versions.register(
                    part.name, self._location(name, part), snapshot.schema.toNullable()
                )
        union_sql = " UNION ALL ".join(
            f"SELECT * FROM {self._versions.identifier(part.name)}"
            for part in snapshot.parts
        )
        empty_sql = f"SELECT inline(CAST(array() AS array<struct<{snapshot.schema.toNullable().toDDL()}>>)) LIMIT 0"
        self.database.ensure(self.location).define_view(
            name, snapshot.query or union_sql or empty_sql
        )
        return self.table(name)

    def _commit(
        self, name: str, snapshot: TableSnapshot, time: datetime | None = None
    ) -> DataFrame:
        self.history(name).record(
            replace(snapshot, time=(time or datetime.now()).astimezone(timezone.utc))
        )
        return self._register(name, snapshot)

    def reopen(self) -> Database:
        """Register every table at its latest commit, using only the stored files. No data is written."""
        folders = list_names(self.spark, self.location)
        prefix = self.database.companion("").name
        if self.database.name not in folders:
            raise ValueError(
                f"there is no database {self.database.name} at {self.location}"
            )
        for folder in folders:
            if folder.startswith(prefix):
                self.companion(folder.removeprefix(prefix)).reopen()
        self.database.ensure(self.location)
        for name in list_names(self.spark, join(self.location, self.database.name)):
            is_file_sink = not self.reopen_table(name) and exists(
                self.spark, join(self.folder(name), _SINK_LOG)
            )
            if is_file_sink and not self.database.has_table(name):
                self.spark.catalog.createTable(
                    self.database.identifier(name), self.folder(name), "parquet"
                )
        return self.database

    def reopen_table(self, name: str) -> TableSnapshot | None:
        """Sync the catalog with the table's version log, and return its current snapshot, if any."""
        if snapshot := self.history(name).current():
            self._register(name, snapshot)
        return snapshot

    def clear(self, name: str, schema: StructType) -> None:
        """Create an empty table, or truncate an existing one, with the given schema."""
        self._commit(name, TableSnapshot("clear", schema))

    def define(self, name: str, query: str) -> None:
        """Define the table as a view over tables in companion warehouses."""
        self._commit(
            name, TableSnapshot("define", self.spark.sql(query).schema, query=query)
        )

    def adopt(self, name: str, location: Location) -> DataFrame:
        """Commit external Parquet files as the table's current version, without copying them."""
        part = TablePart(
            unique_name(name),
            size_in_bytes(self.spark, location),
            to_qualified_uri(self.spark, location),
        )
        return self._commit(
            name,
            TableSnapshot(
                "adopt", self.spark.read.parquet(str(location)).schema, (part,)
            ),
        )

    def write_part(
        self, name: str, df: DataFrame, target_bytes: int | None = TARGET_FILE_BYTES
    ) -> TablePart:
        """Write a DataFrame as a new table part, which is invisible to readers until committed.

        Small partitions are coalesced into files of about ``target_bytes``; ``None`` disables coalescing.
        """
        folder = OwnedPath(self.spark, self.folder(name), name)
        write_files(
            coalesce_to_target_size(df, target_bytes) if target_bytes else df,
            folder.location,
        )
        return TablePart(folder.name, size_in_bytes(self.spark, folder.location))

    def replace(
        self,
        name: str,
        df: DataFrame,
        time: datetime | None = None,
        target_bytes: int | None = TARGET_FILE_BYTES,
        batch: int = -1,
    ) -> DataFrame:
        """Create the table or replace its data and schema, as of ``time``. A failed write leaves it unchanged."""
        part = self.write_part(name, df, target_bytes)
        return self._commit(
            name, TableSnapshot("load", df.schema, (part,), batch=batch), time
        )

    def replace_datasets(
        self, datasets: Mapping[Dataset, DataFrame]
    ) -> dict[Dataset, DataFrame]:
        """Replace the tables of several datasets concurrently. Each replacement is atomic."""
        return write_concurrently(
            self.spark,
            lambda dataset: self.replace(dataset.name, datasets[dataset]),
            datasets,
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        batch: int,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Append a micro-batch as a new part, skipping batches that are already committed.

        The newest parts are periodically compacted into one using ``merge``. This keeps the part count
        logarithmic, and the amortized cost of a batch scales with its own size.
        """
        snapshot = self.state(name)
        if snapshot.batch >= batch:
            return
        parts = (
            *snapshot.parts,
            self.write_part(name, df.to(snapshot.schema.toNullable())),
        )
        if num_to_compact := _count_parts_to_compact(parts):
            parts = (
                *parts[:-num_to_compact],
                self.write_part(
                    name,
                    merge(
                        self.read(
                            name, replace(snapshot, parts=parts[-num_to_compact:])
                        )
                    ),
                ),
            )
        self._commit(name, replace(snapshot, action="append", parts=parts, batch=batch))
        self.retire_versions(name)

    def state_as_of(self, name: str, timestamp: datetime) -> TableSnapshot:
        """Return the latest snapshot at or before a timestamp. Raise ValueError if it isn't retained."""
        snapshot = next(
            (
                entry
                for entry in self.history(name).states()
                if entry.time <= timestamp.astimezone()
            ),
            None,
        )
        if snapshot is None or not all(
            exists(self.spark, self._location(name, part)) for part in snapshot.parts
        ):
            raise ValueError(f"{name} has no kept state as of {timestamp}")
        return snapshot

    def as_of(self, name: str, timestamp: datetime) -> DataFrame:
        """Read the table as of a timestamp (time travel)."""
        return self.read(name, self.state_as_of(name, timestamp))

    def roll_back(
        self, name: str, timestamp: datetime, time: datetime | None = None
    ) -> DataFrame:
        """Restore the data and schema as of ``timestamp``, without copying. The superseded version stays readable."""
        return self._commit(
            name, replace(self.state_as_of(name, timestamp), action="rollback"), time
        )

    def compact(self, name: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
        """Rewrite the table into files of about ``target_bytes``, preserving its rows and their order."""
        snapshot = self.state(name)
        sort_key = struct("_metadata.file_path", "_metadata.row_index")
        if not snapshot.parts:
            return self._register(name, snapshot)
        df = self.read(name, snapshot).select(
            struct("*").alias("row"), sort_key.alias("place")
        )
        num_files = math.ceil(sum(part.size for part in snapshot.parts) / target_bytes)
        df = (
            df.repartitionByRange(num_files, "place")
            .sortWithinPartitions("place")
            .select("row.*")
        )
        return self._commit(
            name,
            replace(
                snapshot, action="compact", parts=(self.write_part(name, df, None),)
            ),
        )

    def retire_versions(self, name: str, keep: int = RETAINED_VERSIONS) -> list[str]:
        """Expire all but the newest ``keep`` versions, and delete unreferenced parts, including incomplete loads.

        Only paths created by this run are deleted. Folders from other runs that no retained
        version references are returned for their owner to delete.
        """
        if keep < 1:
            raise ValueError("the current version must be kept")
        version_log = self.history(name)
        folder = self.folder(name)
        referenced_parts = {
            part.name
            for snapshot in islice(version_log.states(), keep)
            for part in snapshot.parts
        }
        # The log must have no gaps, or a timestamp inside a gap would resolve to the preceding snapshot.
        for version in reversed(version_log.versions()[keep:]):
            if not OwnedPath.remove_if_own(version_log.location(version)):
                break
        orphaned_paths = []
        for part in sorted(set(list_names(self.spark, folder)) - referenced_parts):
            if OwnedPath.remove_if_own(join(folder, part)):
                self.spark.sql(
                    f"DROP TABLE IF EXISTS {self._versions.identifier(part)}"
                )
            else:
                orphaned_paths.append(join(folder, part))
        return orphaned_paths


class IcebergWarehouse:
    """Tables in an Iceberg catalog, which natively provides atomic replacement and version history."""

    def __init__(self, database: Database, location: Location):
        self.database = database
        self.location = to_qualified_uri(database.spark, location)

    def replace(self, name: str, df: DataFrame) -> None:
        writer = df.writeTo(self.database.ensure(self.location).identifier(name)).using(
            "iceberg"
        )
        # Iceberg table properties for location, file format, target file size and compression codec.
        properties = {
            "location": child(join(self.location, self.database.name), name),
            "write.format.default": "parquet",
            "write.target-file-size-bytes": str(TARGET_FILE_BYTES),
            "write.parquet.compression-codec": COMPRESSION,
        }
        for key, value in properties.items():
            writer = writer.tableProperty(key, value)
        writer.createOrReplace()


def create_scratch_database(spark: SparkSession) -> Database:
    """Create a uniquely named database stored in the shared folder."""
    return Database(spark, unique_name("terracut")).ensure(
        scratch_folder(spark, "database")
    )


def create_warehouse(
    spark: SparkSession, location: Location | None = None
) -> Warehouse:
    """Create a warehouse with a new database, stored at ``location`` or by default in the shared folder."""
    return Warehouse(
        Database(spark, unique_name("terracut")),
        location or scratch_folder(spark, "warehouse"),
    )
