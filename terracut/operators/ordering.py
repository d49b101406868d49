"""Ranking, running totals and lag/lead for keys too large for a single task.

A regular window sends all rows for a key to one task. These operators instead split the rows into
evenly sized range partitions, which may divide a key, apply the window within each partition, and
carry state across boundaries using one summary row per partition. The partitions are checkpointed
so that all consumers and task retries see the same boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    desc,
    expr,
    lag,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    zeroifnull,
)

from terracut.operators.joins import prepare_lookup_table, null_safe_join
from terracut.sources.scratch import checkpoint

# monotonically_increasing_id stores the row index in these low bits and the partition ID above them.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Add consecutive zero-based row numbers in sort order. Return the sorted DataFrame and its row count."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    # Only one count per partition is collected to the driver.
    partition_sizes = dict(
        indexed_df.groupBy(shiftright(output_col, _ROW_BITS)).count().collect()
    )
    last_partition = max(partition_sizes, default=0)
    *offsets, row_count = accumulate(
        (partition_sizes.get(index, 0) for index in range(last_partition + 1)),
        initial=0,
    )
    offset_sql = f"from_json('{offsets}', 'array<bigint>')[int(shiftright({output_col}, {_ROW_BITS}))]"
    return (
        indexed_df.withColumn(
            output_col, expr(f"{offset_sql} + ({output_col} & {2**_ROW_BITS - 1})")
        ),
        row_count,
    )


def _with_prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    summary_agg: Column,
    window_fn: Callable[[str, WindowSpec], Column],
) -> DataFrame:
    """Apply ``window_fn`` within each partition (``_within``) and over earlier partitions' summaries (``_carried``)."""
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    summaries = partitioned_df.groupBy(*keys, "_slice").agg(
        summary_agg.alias("_summary")
    )
    carry_expr = window_fn("_summary", Window.partitionBy(*keys).orderBy("_slice"))
    # Only keys that span a partition boundary carry a value, so this has at most one row per partition.
    carry_df = summaries.select(*keys, "_slice", carry_expr.alias("_carried")).filter(
        "_carried IS NOT NULL"
    )
    local_expr = window_fn(
        value_col, Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    )
    return null_safe_join(
        partitioned_df.withColumn("_within", local_expr),
        broadcast(carry_df),
        [*keys, "_slice"],
        "left",
    )


def with_exclusive_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over preceding rows with the same key, or 0 for the key's first row."""

    def sum_preceding(column: str, window: WindowSpec) -> Column:
        return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    scanned_df = _with_prefix_scan(
        df, keys, order_by, value_col, F.sum(value_col), sum_preceding
    )
    return scanned_df.select(
        *df.columns, (zeroifnull("_within") + zeroifnull("_carried")).alias(output_col)
    )


def with_adjacent_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    following: bool = False,
) -> DataFrame:
    """Add ``value_col`` from the key's previous or next row, or null if there is none. Values must be non-null."""
    boundary_value = (min_by if following else max_by)(value_col, struct(*order_by))
    sort_order = [(desc if following else asc)(column) for column in order_by]
    scanned_df = _with_prefix_scan(
        df,
        keys,
        sort_order,
        value_col,
        boundary_value,
        lambda column, window: lag(column).over(window),
    )
    return scanned_df.select(
        *df.columns, coalesce("_within", "_carried").alias(output_col)
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key with their one-based ``position``.

    Spark applies the window group limit in each task before the shuffle, so a hot key shuffles at
    most ``n`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {n}")


def weighted_medians(
    counts: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute the exact ``lower_median`` and ``upper_median`` per key from value frequencies."""
    cumulative_counts = with_exclusive_running_total(
        counts, keys, [value_col], weight_col, "_before"
    )
    totals = counts.groupBy(*keys).agg(F.sum(weight_col).alias("_total"))

    def value_at_rank(rank_sql: str) -> Column:
        return expr(
            f"max(IF(_before < {rank_sql} AND {rank_sql} <= _before + {weight_col}, {value_col}, NULL))"
        )

    return (
        null_safe_join(cumulative_counts, prepare_lookup_table(totals), keys)
        .groupBy(*keys)
        .agg(
            value_at_rank("(_total + 1) div 2").alias("lower_median"),
            value_at_rank("_total div 2 + 1").alias("upper_median"),
        )
    )
