"""Process the change data capture (CDC) feed for places between releases.

Changes can arrive late, duplicated or out of order. They are ordered by ``changed_at`` and then
``change_id``, never by arrival time, and each contains the full state of the place after the edit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from terracut.functions.attributes import primary_category, primary_name
from terracut.model import PLACES
from terracut.operators.features import union_by_name
from terracut.operators.ordering import with_adjacent_value
from terracut.sources.folders import Location
from terracut.sources.tables import read_table, table_location
from terracut.sources.warehouse import Warehouse, create_warehouse, with_ingestion_time

FEED_SCHEMA = """
    change_id bigint, place_id string, change_type string, changed_at timestamp, received_at timestamp,
    geometry binary, bbox struct<xmin: float, ymin: float, xmax: float, ymax: float>,
    place_name string, category string, confidence double
"""
CHANGE_TYPES = ("added", "changed", "removed")
CHANGE_ORDER = ["changed_at", "change_id"]
PLACE_STATE_COLUMNS = ["place_name", "category", "confidence", "geometry", "bbox"]


def _rejection_reason() -> Column:
    is_known_type = coalesce(col("change_type").isin(*CHANGE_TYPES), lit(False))
    return when(col("changed_at").isNull(), "no_time").when(
        ~is_known_type, "unknown_type"
    )


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that have a timestamp and a known change type."""
    return changes.filter(_rejection_reason().isNull())


def rejected(changes: DataFrame) -> DataFrame:
    """Return invalid changes with their rejection ``reason``, deduplicated by ``change_id``."""
    return (
        changes.withColumn("reason", _rejection_reason())
        .filter("reason IS NOT NULL")
        .dropDuplicates(["change_id"])
    )


def to_place_rows(changes: DataFrame) -> DataFrame:
    """Map changes to the places schema, plus ``change_id``, ``changed_at`` and a ``removed`` flag."""
    return changes.selectExpr(
        "place_id AS id",
        "geometry",
        "bbox",
        "struct(place_name AS primary) AS names",
        "struct(category AS primary) AS categories",
        "confidence",
        "changed_at AS update_time",
        *CHANGE_ORDER,
        "change_type = 'removed' AS removed",
    )


def merge_latest_edits(stored: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the latest record per ``id`` from the stored rows and the edits (see ``to_place_rows``).

    A row that was never edited is treated as older than any edit, and a stored edit takes precedence
    over its duplicate. Each task shuffles one row per place, however many edits that place has.
    """
    combined = union_by_name([stored.withColumn("_stored", lit(True)), edits])
    latest = max_by(struct("*"), struct(*CHANGE_ORDER, "_stored")).alias("place")
    return combined.groupBy("id").agg(latest).select("place.*").drop("_stored")


def apply_feed(warehouse: Warehouse, table_name: str, changes: DataFrame) -> DataFrame:
    """Atomically apply upserts and deletes to a stored places table, and return it with one row per id.

    ``changes`` is the feed since the table's release; applying it is idempotent. Invalid changes
    are written to ``<table_name>_quarantine``.
    """
    warehouse.replace(f"{table_name}_quarantine", rejected(changes))
    merged = merge_latest_edits(
        warehouse.table(table_name),
        with_ingestion_time(to_place_rows(filter_valid_changes(changes))),
    )
    return warehouse.replace(
        table_name, merged.filter("removed IS NOT TRUE").drop("removed")
    )


def versions(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of edited places. ``valid_to`` is exclusive, and null for current versions."""
    # Deduplicate changes with the same place and timestamp: only the highest change_id ever took effect.
    latest_state = max_by(
        struct("change_id", "change_type", *PLACE_STATE_COLUMNS), "change_id"
    )
    deduplicated = (
        filter_valid_changes(changes)
        .groupBy("place_id", col("changed_at").alias("valid_from"))
        .agg(latest_state.alias("state"))
    )
    intervals = with_adjacent_value(
        deduplicated,
        ["place_id"],
        ["valid_from"],
        "valid_from",
        "valid_to",
        following=True,
    )
    history = intervals.select("place_id", "valid_from", "valid_to", "state.*").filter(
        "change_type != 'removed'"
    )
    return history.drop("change_type")


def as_of(history: DataFrame, timestamp: Column) -> DataFrame:
    """Return a point-in-time snapshot of the edited places at ``timestamp``."""
    return history.filter(
        (col("valid_from") <= timestamp)
        & ~coalesce(col("valid_to") <= timestamp, lit(False))
    )


def apply_changes(
    spark: SparkSession, data_dir: Location, *, output: Location | None = None
) -> DataFrame:
    """Apply the change feed to the places table and return the resulting places."""
    warehouse = create_warehouse(spark, output)
    warehouse.adopt(PLACES.name, table_location(data_dir, "places"))
    table = apply_feed(
        warehouse, PLACES.name, read_table(spark, data_dir, "place_changes")
    )
    geometry_hex = F.hex("geometry").alias("geometry_hex")
    return table.select(
        "id",
        primary_name(),
        primary_category(),
        "confidence",
        geometry_hex,
        "change_id",
    )


def place_history(
    spark: SparkSession, data_dir: Location, *, output: Location | None = None
) -> DataFrame:
    """Write and return the history of edited places, for point-in-time queries."""
    changes = read_table(spark, data_dir, "place_changes")
    history = create_warehouse(spark, output).replace(
        f"{PLACES.name}_history", versions(changes)
    )
    return history.select(
        "change_id",
        "place_id",
        "valid_from",
        "valid_to",
        "place_name",
        "category",
        "confidence",
    )
