"""Change feed monitoring: change counts and arrival delays by hour and change type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from terracut.operators.features import union_by_name
from terracut.plans.changes.feed import FEED_SCHEMA
from terracut.session import session_settings
from terracut.sources.warehouse import Warehouse
from terracut.streaming.arrivals import FileStreamConfig

LATE_AFTER_S = 3600
COUNTS_SCHEMA = "hour_start timestamp, change_type string, change_count bigint, late_count bigint, max_delay_s bigint"

# State retains every change ID, so keep it on disk in RocksDB and checkpoint only each batch's changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_GROUP_KEYS = ["hour_start", "change_type"]


def _floor_to_interval(micros: str, seconds: int) -> str:
    return f"({micros} - pmod({micros}, {seconds * 1_000_000}L))"


def deduplicate_change_stream(changes: DataFrame) -> DataFrame:
    """Emit each change with a non-null ``changed_at`` only in the first batch that contains it. Requires update mode.

    Unlike ``dropDuplicates``, an aggregation combines heavily duplicated rows before the shuffle. There
    is no watermark, because duplicates must be detected however late they arrive.
    """
    delay_micros = _floor_to_interval(
        "(unix_micros(received_at) - unix_micros(changed_at))", 1
    )
    events = changes.filter("changed_at IS NOT NULL").selectExpr(
        "change_id",
        "change_type",
        f"timestamp_micros({_floor_to_interval('unix_micros(changed_at)', 3600)}) AS hour_start",
        f"{delay_micros} div 1000000 AS delay_s",
    )
    # In a streaming query this is the batch timestamp, which the checkpoint preserves for replays.
    with_batch_time = events.withColumn("batch_time", current_timestamp())
    deduplicated = with_batch_time.groupBy(events.columns).agg(
        expr("min(batch_time) = max(batch_time) AS is_new")
    )
    return deduplicated.filter("is_new").drop("is_new")


def hourly_counts(changes: DataFrame) -> DataFrame:
    """Compute the change count, late count and maximum delay for each UTC hour and change type."""
    return changes.groupBy(_GROUP_KEYS).agg(
        count("*").alias("change_count"),
        count_if(col("delay_s") > LATE_AFTER_S).alias("late_count"),
        F.max("delay_s").alias("max_delay_s"),
    )


def _merge_counts(existing: DataFrame, increments: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("change_count", "late_count"))
    return (
        union_by_name([existing, increments])
        .groupBy(_GROUP_KEYS)
        .agg(*sums, F.max("max_delay_s").alias("max_delay_s"))
    )


def start_change_counts(
    warehouse: Warehouse,
    config: FileStreamConfig,
    name: str = "change_counts",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that maintains an ``hourly_counts`` table. It is small, so each batch replaces it atomically.

    The table is tied to the checkpoint: to recount from scratch, use a new table name and a new checkpoint.
    ``state_partitions`` defaults to one per core and can't be changed after the first run.
    """
    spark = warehouse.spark

    def write_batch(new_changes: DataFrame, batch_id: int) -> None:
        if warehouse.state(name).batch >= batch_id:
            # A replayed batch is already in the table, but it must still run to update the state store.
            new_changes.write.format("noop").mode("append").save()
            return
        warehouse.replace(
            name,
            _merge_counts(warehouse.table(name), hourly_counts(new_changes)),
            batch=batch_id,
        )
        warehouse.retire_versions(name)

    snapshot = warehouse.reopen_table(name)
    config.require_in_step(spark, snapshot)
    if snapshot is None:
        warehouse.clear(name, StructType.fromDDL(COUNTS_SCHEMA))
    new_changes = deduplicate_change_stream(config.read(spark, FEED_SCHEMA))
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(
            state_partitions or spark.sparkContext.defaultParallelism
        )
    }
    with session_settings(spark, STATE_SETTINGS), session_settings(
        spark, shuffle_settings, override=bool(state_partitions)
    ):
        return (
            config.writer(new_changes)
            .outputMode("update")
            .foreachBatch(write_batch)
            .start()
        )
