"""Table version history, stored in the table's folder so that later sessions can load it."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from terracut.sources.folders import OwnedPath, exists, join, list_names, read_text

HISTORY_FOLDER = "_history"


@dataclass(frozen=True)
class TablePart:
    """A fully written folder of Parquet files: ``name`` in the table's folder, or an external ``location``."""

    name: str
    size: int
    location: str | None = None


@dataclass(frozen=True)
class TableSnapshot:
    """One ``version`` of a table, defined by its ``parts`` or by a ``query`` over other tables.

    ``batch`` is the ID of the last streaming micro-batch included in the snapshot.
    """

    action: str
    schema: StructType
    parts: tuple[TablePart, ...] = ()
    query: str | None = None
    batch: int = -1
    version: int = 0
    time: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    def to_json(self) -> str:
        return json.dumps(
            asdict(self)
            | {"schema": self.schema.jsonValue(), "time": self.time.isoformat()}
        )

    @classmethod
    def from_json(cls, text: str) -> TableSnapshot:
        payload = json.loads(text)
        schema = StructType.fromJson(payload["schema"])
        time = datetime.fromisoformat(payload["time"])
        parts = tuple(TablePart(**part) for part in payload["parts"])
        return cls(**payload | {"schema": schema, "time": time, "parts": parts})


class VersionLog:
    """A log with one JSON file per table version. A version is committed when its file is renamed into place."""

    def __init__(self, spark: SparkSession, table_folder: str):
        self._spark = spark
        self._folder = join(table_folder, HISTORY_FOLDER)

    def location(self, version: int) -> str:
        return join(self._folder, f"{version:010}.json")

    def versions(self) -> list[int]:
        """Return the committed version numbers, newest first."""
        names = (
            list_names(self._spark, self._folder)
            if exists(self._spark, self._folder)
            else []
        )
        return [int(name.removesuffix(".json")) for name in reversed(names)]

    def states(self) -> Iterator[TableSnapshot]:
        """Iterate over the committed snapshots, newest first."""
        return (
            TableSnapshot.from_json(read_text(self._spark, self.location(version)))
            for version in self.versions()
        )

    def current(self) -> TableSnapshot | None:
        return next(self.states(), None)

    def record(self, snapshot: TableSnapshot) -> None:
        """Commit a snapshot as the next version."""
        version = max(self.versions(), default=0) + 1
        temp_file = OwnedPath(self._spark, self._folder, ".draft")
        temp_file.write_text(replace(snapshot, version=version).to_json())
        temp_file.move_to(self.location(version))
