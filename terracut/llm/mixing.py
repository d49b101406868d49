"""Mix data sources to target weights by upsampling and downsampling their documents.

Document sizes are aggregated by source to derive a sampling rate for each source. Every document is
emitted ``floor(rate)`` times, plus once more if its normalized hash is below the fractional part of
the rate. Documents are never grouped by source, so a source can be arbitrarily large, and the
per-source statistics remain a distributed table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from terracut.llm.rows import column, unwrap_rows, wrap_rows
from terracut.llm.words import WORD_PATTERN
from terracut.operators.joins import prepare_lookup_table, null_safe_join
from terracut.operators.ordering import number_rows
from terracut.sources.scratch import materialize

# Takes one row per ``source`` with its ``source_size`` and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def weights_from_table(weights: DataFrame) -> Weighting:
    """Look up weights in a table of ``source`` and ``weight``. Missing sources are treated as weight 0."""
    source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    return lambda sources: null_safe_join(sources, source_weights, ["source"], "left")


def weights_from_pattern(pattern: Sequence[float]) -> Weighting:
    """Assign the weights in ``pattern`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered, _ = number_rows(sources, [asc_nulls_last("source")], "place")
        weight = lit([float(weight) for weight in pattern])[
            (col("place") % len(pattern)).cast("int")
        ]
        return numbered.withColumn("weight", weight).drop("place")

    return assign_weights


def with_targets(sources: DataFrame, share: float, max_rate: float) -> DataFrame:
    """Add each source's ``target`` size and sampling ``rate``.

    A budget of ``share`` times the total size is allocated by weight. Each target is capped at ``max_rate``
    times its source's size, and the excess is redistributed until no source exceeds its cap.
    """
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    sources = materialize(sources.withColumn("weight", weight))
    max_target = col("source_size") * float(max_rate)
    scale, capped_count = 0.0, None
    while True:
        is_capped = col("weight") * scale > max_target
        stats = sources.agg(
            count_if(is_capped).alias("full"),
            (
                F.sum("source_size") * share
                - F.sum(when(is_capped, max_target).otherwise(0))
            ).alias("left"),
            F.sum(when(~is_capped, col("weight"))).alias("weight"),
        ).first()
        if stats.full == capped_count or not stats.weight:
            break
        scale = max(scale, stats.left / stats.weight)
        capped_count = stats.full
    targets = sources.withColumn("target", least(col("weight") * scale, max_target))
    rate = least(zeroifnull(try_divide("target", "source_size")), lit(float(max_rate)))
    return targets.withColumn("rate", rate)


def _copies(seed: Column) -> Column:
    uniform = shiftrightunsigned(xxhash64(seed.cast("long"), "doc_id"), 11) / float(
        2**53
    )
    return floor("rate") + (uniform < col("rate") % 1).cast("long")


def _with_best_seeds(
    sizes: DataFrame, targets: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    """Add the ``seed`` that brings each source's sampled size closest to its target."""
    joined = null_safe_join(sizes, prepare_lookup_table(targets), ["source"])
    errors = (
        F.abs(F.sum(_copies(lit(seed)) * col("size")) - col("target")) for seed in seeds
    )
    trials = (
        struct(err.alias("miss"), lit(seed).cast("long").alias("seed"))
        for err, seed in zip(errors, seeds)
    )
    return joined.groupBy(*targets.columns).agg(
        array_min(array(*trials))["seed"].alias("seed")
    )


class SourceMix:
    """A weighted mixture of document sources.

    ``size`` is the size of a document. It defaults to the word count of ``text``, but a token count
    column also works. A single Bernoulli sample can be far off target for a small source, so each source
    uses the seed in ``seeds`` with the smallest error. Pass one seed for strictly independent sampling.
    Results are deterministic regardless of partitioning.

    A null source is treated as a separate source. Null or negative sizes and weights count as 0, and a
    source of size 0 gets no copies. Duplicate rows are all counted, and rows with the same id (including
    null) share a random value. Output columns overwrite input columns of the same name. Empty input
    produces empty output.
    """

    def __init__(
        self,
        documents: DataFrame,
        weighting: Weighting,
        share: float = 1.0,
        max_rate: float = 3.0,
        seeds: Sequence[int] = range(16),
        size: Column | None = None,
        id_column: str = "doc_id",
        source_column: str = "source",
    ):
        size = (
            word_count(col("text"))
            if size is None
            else greatest(size.cast("long"), lit(0))
        )
        self._documents = wrap_rows(
            documents, doc_id=column(id_column), source=column(source_column), size=size
        )
        self._sizes = materialize(self._documents.select("doc_id", "source", "size"))
        source_sizes = self._sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        targets = with_targets(weighting(source_sizes), share, max_rate)
        self._sources = prepare_lookup_table(
            _with_best_seeds(self._sizes, targets, seeds)
        )

    def _drawn(self, df: DataFrame) -> DataFrame:
        return null_safe_join(df, self._sources, ["source"]).withColumn(
            "copies", _copies(col("seed"))
        )

    def plan(self) -> DataFrame:
        """Return each document's ``size`` and number of ``copies``, with its source's size, weight, target and rate."""
        return self._drawn(self._sizes).drop("seed")

    def documents(self, copy_column: str | None = "copy") -> DataFrame:
        """Return the mixed corpus, one row per sampled copy, with a zero-based index in ``copy_column`` if set."""
        sampled = self._drawn(self._documents).filter("copies > 0")
        copies = sampled.withColumn("copy", expr("explode(sequence(0, copies - 1))"))
        return unwrap_rows(copies, {copy_column: col("copy")} if copy_column else None)
