"""Apply streaming upserts and deletes from the change feed to the region's places table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from terracut.functions.boxes import in_region, overlaps_region
from terracut.model import DEFAULT_REGION, PLACES, Region
from terracut.operators.features import deduplicate_by_id, union_by_name
from terracut.plans.changes.feed import (
    FEED_SCHEMA,
    to_place_rows,
    filter_valid_changes,
    rejected,
)
from terracut.session import create_local_dataframe
from terracut.sources.parquet import write_parquet
from terracut.sources.warehouse import INGESTED_AT, Warehouse, with_ingestion_time
from terracut.streaming.arrivals import FileStreamConfig

# Selects the latest edit per place. Ties between duplicate changes go to the earliest ingested.
_LATEST_EDIT_AGG = f"max_by(struct(*), struct(changed_at, change_id, -unix_micros({INGESTED_AT}))) AS edit"


def _get_latest_edits(edits: DataFrame) -> DataFrame:
    return edits.groupBy("id").agg(expr(_LATEST_EDIT_AGG)).select("edit.*")


class LivePlaces:
    """A merge-on-read table of the region's places, maintained from the change feed.

    It is backed by a release snapshot, written once, and an edit log whose latest entry per place
    overrides the snapshot. Each batch only appends its own edits, atomically. Deletes are kept as
    tombstones, so a late-arriving older change cannot restore a deleted place.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = PLACES.name,
        region: Region = DEFAULT_REGION,
    ):
        self._warehouse = warehouse
        self._name = name
        self._region = region
        self._parts = warehouse.companion("parts")
        self._release = f"{name}_release"
        self._edits = f"{name}_edits"
        self.quarantine = warehouse.folder(f"{name}_quarantine")

    def load(self, places: DataFrame) -> None:
        """Initialize the table from a release's places, discarding any previous edits."""
        empty_edits = to_place_rows(
            create_local_dataframe(self._warehouse.spark, [], FEED_SCHEMA)
        )
        snapshot = union_by_name(
            [deduplicate_by_id(in_region(places, self._region)), empty_edits]
        )
        release = self._parts.replace(self._release, with_ingestion_time(snapshot))
        self._parts.clear(self._edits, release.schema)
        release, edits = map(
            self._parts.database.identifier, (self._release, self._edits)
        )
        self._warehouse.define(
            self._name,
            f"""
            SELECT * EXCEPT (removed) FROM {release} LEFT ANTI JOIN {edits} USING (id)
            UNION ALL
            SELECT * EXCEPT (removed) FROM (SELECT edit.* FROM (SELECT {_LATEST_EDIT_AGG} FROM {edits} GROUP BY id))
            WHERE NOT removed
            """,
        )

    def apply_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of upserts and deletes. Places that move out of the region are deleted."""
        write_parquet(rejected(changes), self.quarantine, f"batch={batch_id}")
        edits = with_ingestion_time(to_place_rows(filter_valid_changes(changes)))
        edits = edits.withColumn(
            "removed", col("removed") | ~overlaps_region(edits, self._region)
        )
        self._parts.append(
            self._edits, _get_latest_edits(edits), batch_id, merge=_get_latest_edits
        )

    def start(self, stream_config: FileStreamConfig) -> StreamingQuery:
        """Start streaming the change feed. Requires a prior ``load`` in this or an earlier session."""
        stream_config.require_in_step(
            self._warehouse.spark, self._parts.state(self._edits)
        )
        for table_name in (self._release, self._edits):
            self._parts.reopen_table(table_name)
        self._warehouse.reopen_table(self._name)
        changes = stream_config.read(self._warehouse.spark, FEED_SCHEMA)
        return stream_config.writer(changes).foreachBatch(self.apply_batch).start()
