"""Join strategy selection and skew handling. The library only broadcasts data whose size is known."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    greatest,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from terracut.sources.catalog import quote
from terracut.sources.scratch import checkpoint, store_with_metrics

MAX_BROADCAST_SETTING = "spark.terracut.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 1024 * 1024

SALT_LOT_ROWS = 500

TILE_ROWS = 32
TILES_PER_TASK = 4

_ROW_BYTES = 32
_FIELD_BYTES = 8
_ELEMENT_BYTES = 16


def _variable_size_terms(value_sql: str, data_type: DataType) -> list[str]:
    """Return SQL terms for the bytes a value occupies beyond its fixed-width slot in the row."""
    match data_type:
        case StringType() | BinaryType():
            return [f"coalesce(octet_length({value_sql}), 0)"]
        case StructType():
            field_terms = (
                _variable_size_terms(f"{value_sql}.{quote(field.name)}", field.dataType)
                for field in data_type
            )
            return [
                str(_FIELD_BYTES * len(data_type)),
                *chain.from_iterable(field_terms),
            ]
        case ArrayType():
            terms = [
                str(_ELEMENT_BYTES),
                *_variable_size_terms("element", data_type.elementType),
            ]
            if all(term.isdigit() for term in terms):
                return [
                    f"{sum(map(int, terms))}L * coalesce(array_size({value_sql}), 0)"
                ]
            return [
                f"coalesce(aggregate({value_sql}, 0L, (total, element) -> total + {' + '.join(terms)}), 0)"
            ]
    return []


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in a broadcast table, in bytes."""
    terms = chain.from_iterable(
        _variable_size_terms(quote(field.name), field.dataType) for field in df.schema
    )
    return expr(" + ".join([f"{_ROW_BYTES + _FIELD_BYTES * len(df.schema)}L", *terms]))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the library's broadcast size threshold for this session."""
    return int(spark.conf.get(MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)))


def with_join_hint(df: DataFrame, size_in_bytes: int | None) -> DataFrame:
    """Hint a broadcast join if the materialized DataFrame is small enough, otherwise a sort-merge join."""
    can_broadcast = (size_in_bytes or 0) <= get_max_broadcast_bytes(df.sparkSession)
    return broadcast(df) if can_broadcast else df.hint("merge")


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint a lookup table and add a size-based hint for joins on potentially skewed keys.

    A small table is broadcast. A large one is shuffled, and adaptive query execution (AQE) splits the
    other side's hot keys across tasks. AQE can only do so if both sides read directly from a
    shuffle, which isn't true of an aggregate on the join key unless it is checkpointed first.
    """
    stored, metrics = store_with_metrics(
        checkpoint, df, size=F.sum(estimate_row_bytes(df))
    )
    return with_join_hint(stored, metrics["size"])


def salted_join(
    probes: DataFrame,
    stored: DataFrame,
    keys: list[str],
    rows_per_bucket: int = SALT_LOT_ROWS,
) -> DataFrame:
    """Run a shuffled inner join, salting hot keys in ``stored`` and replicating their probes to every salt bucket.

    AQE detects skew by input size in bytes. This handles the case it misses: keys with little
    input data that produce a very large number of pairs.
    """
    hot_keys = (
        stored.groupBy(keys)
        .agg(ceil(count("*") / rows_per_bucket).alias("_lots"))
        .filter("_lots > 1")
    )
    hot_keys = prepare_lookup_table(hot_keys)
    all_salts = expr("explode(sequence(0, coalesce(_lots, 1) - 1))")
    row_salt = when(col("_lots").isNull(), 0).otherwise(
        pmod(xxhash64(*stored.columns), "_lots")
    )
    left = (
        probes.join(hot_keys, keys, "left").withColumn("_salt", all_salts).drop("_lots")
    )
    right = (
        stored.join(hot_keys, keys, "left").withColumn("_salt", row_salt).drop("_lots")
    )
    return left.join(right.hint("merge"), [*keys, "_salt"]).drop("_salt")


def _plan_join_tiles(
    probes: DataFrame, stored: DataFrame, keys: list[str], target_tiles: int
) -> DataFrame:
    """Return the tile grid for each key that needs splitting: ``_rows`` for probes, ``_columns`` for stored rows."""
    left, right = (
        df.groupBy(keys).agg(
            count("*").alias(side),
            F.sum(estimate_row_bytes(df)).cast("double").alias(f"{side}_bytes"),
        )
        for df, side in ((probes, "_probes"), (stored, "_stored"))
    )
    costs = {
        "work": expr("_probes_bytes * _stored_bytes"),
        "size": expr("_probes_bytes + _stored_bytes"),
    }
    key_stats, totals = store_with_metrics(
        checkpoint,
        left.join(right, keys),
        **{name: F.sum(cost) for name, cost in costs.items()},
    )
    cost_share = greatest(*(cost / (totals[name] or 1) for name, cost in costs.items()))
    # Square tiles minimize row replication.
    ideal_rows_sql = "greatest(bigint(round(sqrt(_tiles * _probes / _stored))), 1)"
    return prepare_lookup_table(
        key_stats.withColumn("_tiles", ceil(target_tiles * cost_share))
        .withColumn(
            "_rows",
            expr(f"least({ideal_rows_sql}, _tiles, ceil(_probes / {TILE_ROWS}))"),
        )
        .withColumn(
            "_columns",
            expr(f"least(ceil(_tiles / _rows), ceil(_stored / {TILE_ROWS}))"),
        )
        .filter("_rows * _columns > 1")
        .select(*keys, "_rows", "_columns")
    )


def tiled_join(probes: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Run a shuffled inner join that splits hot keys into tiles, for wide rows that are expensive to compare.

    Each pair belongs to exactly one tile. Tiles are allocated by a key's share of the total cost, not its absolute
    size, so replication doesn't grow with the input. A large side that matches only a few rows isn't replicated.
    """
    spark = stored.sparkSession
    # An explicit partition count stops AQE from coalescing tiles that are small in bytes.
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        4 * spark.sparkContext.defaultParallelism,
    )
    tile_plan = _plan_join_tiles(probes, stored, keys, TILES_PER_TASK * num_partitions)

    def partition_by_tile(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        tile_indices = {
            hashed_axis: pmod(
                xxhash64(*df.columns), expr(f"coalesce({hashed_axis}s, 1)")
            ),
            replicated_axis: expr(
                f"explode(sequence(0, coalesce({replicated_axis}s, 1) - 1))"
            ),
        }
        replicated = (
            df.join(tile_plan, keys, "left")
            .withColumns(tile_indices)
            .drop("_rows", "_columns")
        )
        return replicated.repartition(num_partitions, *keys, "_row", "_column")

    left = partition_by_tile(probes, "_row", "_column")
    right = partition_by_tile(stored, "_column", "_row")
    return left.join(right.hint("merge"), [*keys, "_row", "_column"]).drop(
        "_row", "_column"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so null keys match each other."""
    renamed = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    conditions = [col(key).eqNullSafe(col(f"_right_{key}")) for key in keys]
    return left.join(renamed, conditions, how).drop(*(f"_right_{key}" for key in keys))
