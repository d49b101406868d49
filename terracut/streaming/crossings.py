"""Detect changes that move a place into or out of a region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from terracut.functions.boxes import in_region, overlaps_region
from terracut.model import DEFAULT_REGION, Region
from terracut.operators.features import union_by_name, with_source_labels
from terracut.operators.joins import prepare_lookup_table
from terracut.operators.ordering import with_adjacent_value
from terracut.plans.changes.feed import CHANGE_ORDER, FEED_SCHEMA, filter_valid_changes
from terracut.sources.scratch import checkpoint
from terracut.sources.warehouse import Warehouse
from terracut.streaming.arrivals import FileStreamConfig

CROSSING_UPDATES_SCHEMA = "change_id bigint, place_id string, changed_at timestamp, direction string, batch bigint"

# Batches with at most this many places use a pushed-down IN filter, so the scan skips most of the log.
MAX_LISTED_PLACES = 200

_CHANGE_KEYS = ["change_id", "place_id", "changed_at"]
_LATEST_AGGS = ["max_by(direction, batch) AS direction", "max(batch) AS batch"]


def compute_region_membership(
    changes: DataFrame, region: Region = DEFAULT_REGION
) -> DataFrame:
    """Flag whether the place is ``inside`` the region after each valid change."""
    inside = (col("change_type") != "removed") & overlaps_region(changes, region)
    return filter_valid_changes(changes).select(
        "change_id", "place_id", "changed_at", inside.alias("inside")
    )


def compute_crossing_updates(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``direction`` of crossings created by incoming membership rows, or null for those they may invalidate.

    A row with no change ID gives a place's initial state. Places without one start outside the region.
    """
    membership = union_by_name(
        [
            with_source_labels(history, is_new=False),
            with_source_labels(incoming, is_new=True),
        ]
    ).groupBy(*_CHANGE_KEYS, "inside")
    membership = membership.agg(expr("struct(inside, min(is_new) AS is_new) AS move"))
    with_previous = with_adjacent_value(
        membership, ["place_id"], CHANGE_ORDER, "move", "before"
    )
    direction = "IF(inside = coalesce(before.inside, false), NULL, IF(inside, 'enter', 'leave'))"
    transitions = with_previous.withColumn("direction", expr(direction))
    return transitions.filter(
        "IF(move.is_new, direction IS NOT NULL, before.is_new)"
    ).select(*_CHANGE_KEYS, "direction")


def _filter_by_places(log: DataFrame, places: DataFrame) -> DataFrame:
    place_ids = [row.place_id for row in places.take(MAX_LISTED_PLACES + 1)]
    if len(place_ids) <= MAX_LISTED_PLACES:
        return log.filter(col("place_id").isin(place_ids))
    return log.join(prepare_lookup_table(places), "place_id", "semi")


def _sort_by_place(log: DataFrame) -> DataFrame:
    return log.orderBy("place_id")


def _latest_per_change(stored: DataFrame) -> DataFrame:
    return stored.groupBy(_CHANGE_KEYS).agg(*map(expr, _LATEST_AGGS))


class RegionCrossings:
    """A table of region crossings maintained from one release's change feed. Use a new name for each release.

    A late change can create or invalidate the next crossing, so region membership is logged for every
    change, sorted by place. Each batch reads the history of the affected places, then appends its
    changes to the log and its crossing updates to the result. Both writes are idempotent.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = "region_crossings",
        region: Region = DEFAULT_REGION,
    ):
        self._warehouse = warehouse
        self._name = name
        self._region = region
        self._parts = warehouse.companion("parts")
        self._log = f"{name}_log"
        self._verdicts = f"{name}_verdicts"

    def load(self, places: DataFrame) -> None:
        """Initialize an empty crossings table and seed the log with the release's places inside the region."""
        initial_state = (
            "bigint(NULL) AS change_id",
            "id AS place_id",
            "timestamp(NULL) AS changed_at",
            "true AS inside",
        )
        self._parts.replace(
            self._log,
            _sort_by_place(in_region(places, self._region).selectExpr(*initial_state)),
        )
        self._parts.clear(self._verdicts, StructType.fromDDL(CROSSING_UPDATES_SCHEMA))
        updates_table = self._parts.database.identifier(self._verdicts)
        latest_sql = f"SELECT {', '.join(_CHANGE_KEYS + _LATEST_AGGS)} FROM {updates_table} GROUP BY ALL"
        self._warehouse.define(
            self._name,
            f"SELECT * EXCEPT (batch) FROM ({latest_sql}) WHERE direction IS NOT NULL",
        )

    def apply_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Update crossings from a micro-batch. The log is written last so a retry still sees the changes as new."""
        incoming = checkpoint(
            compute_region_membership(changes, self._region).distinct()
        )
        history = _filter_by_places(
            self._parts.table(self._log), incoming.select("place_id").distinct()
        )
        self._parts.append(
            self._verdicts,
            with_source_labels(
                compute_crossing_updates(history, incoming), batch=batch_id
            ),
            batch_id,
            merge=_latest_per_change,
        )
        self._parts.append(
            self._log,
            incoming.sortWithinPartitions("place_id"),
            batch_id,
            merge=_sort_by_place,
        )

    def start(self, stream_config: FileStreamConfig) -> StreamingQuery:
        """Start streaming the change feed. Requires a prior ``load`` in this or an earlier session."""
        stream_config.require_in_step(
            self._warehouse.spark, self._parts.state(self._log)
        )
        for table_name in (self._log, self._verdicts):
            self._parts.reopen_table(table_name)
        self._warehouse.reopen_table(self._name)
        changes = stream_config.read(self._warehouse.spark, FEED_SCHEMA)
        return stream_config.writer(changes).foreachBatch(self.apply_batch).start()
