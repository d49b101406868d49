"""Similarity self-join for short lines, where a single edit can change every word key and n-gram.

A line that allows k edits is split into k + 1 segments. In a similar line, some segment i is unchanged,
with at most i edits before it and k - i after it, so only a few positions need probing (Li, Deng,
Wang and Feng, "Pass-Join: A Partition-based Method for Similarity Joins", 2011). No pair is missed.

Most pairs that share a segment are false positives. An edit removes at most two bigrams from a line, so
comparing bigram bitmaps prunes those candidates without computing the edit distance.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from terracut.operators.joins import salted_join
from terracut.session import create_local_dataframe
from terracut.sources.scratch import materialize

# Longer lines have enough n-grams to be sampled. Each length up to this limit maps to one bit of a 64-bit mask.
SHORT_LINE_CHARS = 39

_BIGRAM_COLUMNS = [f"bigrams_{i}" for i in range(4)]


def _plan_segments(similarity_percent: int) -> tuple[list[tuple], list[tuple]]:
    """Return the segments for each line length, and the positions to probe for segments of lines at least as long."""
    segments, probe_masks = [], defaultdict(int)
    for length in range(1, SHORT_LINE_CHARS + 1):
        max_edits = length * (100 - similarity_percent) // 100
        width = length // (max_edits + 1)
        for index in range(max_edits + 1):
            segments.append((length, index, index * width, width, 1 << length))
            for probe_length in range(length - max_edits, length + 1):
                for start in range(probe_length - width + 1):
                    shift = start - index * width
                    if (
                        abs(shift) <= index
                        and abs(length - probe_length + shift) <= max_edits - index
                    ):
                        probe_masks[probe_length, index, start, width] |= 1 << length
    return segments, [
        (*probe, length_mask) for probe, length_mask in probe_masks.items()
    ]


def _with_bigram_bitmaps(lines: DataFrame) -> DataFrame:
    """Add ``_BIGRAM_COLUMNS``, a bitmap of the hashed character bigrams of each ``line``."""
    bit_expr = f"pmod(hash(substring(line, n, 2)), {64 * len(_BIGRAM_COLUMNS)})"
    hashed = lines.withColumn(
        "bits",
        expr(f"transform(sequence(1, greatest(length - 1, 1)), n -> {bit_expr})"),
    )
    bitmap_template = "aggregate(bits, 0L, (held, bit) -> IF(bit div 64 = {}, held | shiftleft(1L, bit % 64), held)) AS {}"
    return hashed.selectExpr(
        *lines.columns,
        *(bitmap_template.format(*args) for args in enumerate(_BIGRAM_COLUMNS)),
    )


def find_short_line_links(lines: DataFrame, similarity_percent: int) -> DataFrame:
    """Return the ``(line_key, other)`` pairs of short lines with an edit similarity of at least ``similarity_percent``.

    Similarity is measured relative to the length of the longer ``line``.
    """
    spark = lines.sparkSession
    short_lines = materialize(
        _with_bigram_bitmaps(
            lines.filter(f"length <= {SHORT_LINE_CHARS}").select(
                "line_key", "line", "length"
            )
        )
    )

    def build_join_keys(plan: list[tuple]) -> DataFrame:
        plan_df = create_local_dataframe(
            spark, plan, "length int, number int, start int, width int, lengths long"
        )
        join_key = "xxhash64(number, substring(line, start + 1, width)) AS key"
        return short_lines.join(broadcast(plan_df), "length").selectExpr(
            join_key, *short_lines.columns, "lengths"
        )

    segments, probes = map(build_join_keys, _plan_segments(similarity_percent))
    other_bigram_columns = [f"other_{name}" for name in _BIGRAM_COLUMNS]
    segments = segments.toDF(
        "key",
        "other",
        "other_line",
        "other_length",
        *other_bigram_columns,
        "length_bit",
    )
    is_candidate = (
        "(lengths & length_bit) != 0 AND (length < other_length OR line_key < other)"
    )
    max_edits = f"int(other_length * {100 - similarity_percent} div 100)"
    missing_counts = (
        " + ".join(f"bit_count({left} & ~{right})" for left, right in zip(*sides))
        for sides in (
            (_BIGRAM_COLUMNS, other_bigram_columns),
            (other_bigram_columns, _BIGRAM_COLUMNS),
        )
    )
    is_similar = f"greatest({', '.join(missing_counts)}) <= 2 * {max_edits} AND levenshtein(line, other_line, {max_edits}) >= 0"
    pairs = salted_join(probes, segments, ["key"])
    return (
        pairs.filter(f"{is_candidate} AND {is_similar}")
        .select("line_key", "other")
        .distinct()
    )
