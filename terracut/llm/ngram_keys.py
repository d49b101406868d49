"""Locality-sensitive join keys for similar lines of any length, built from sampled character n-grams.

A line's n-gram hashes are placed on a hash ring divided into equal bins, and the first hash from the
start of each bin is a sample. As in MinHash, the probability that two lines share a sample is the
Jaccard similarity of their n-grams, which depends on the fraction of the line that was edited rather
than the number of edits. Each key combines three samples, so one common phrase rarely causes a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_NGRAM_LENGTH = 8
_SAMPLES = 32
_ARC_BITS = 64 - (_SAMPLES - 1).bit_length()
# Offsets from a key's first sample. The pairwise distances are distinct, so two keys share at most one sample.
_KEY_OFFSETS = (0, 9, 19)


def sketch_lines(lines: DataFrame) -> DataFrame:
    """Replace each ``line`` with its ``sketch``: 16 bits per sample, packed four to a long.

    The other columns must uniquely identify each line. A very short line is treated as a single n-gram.
    N-grams are exploded into rows and aggregated on the fly because that uses code generation, whereas
    a higher-order function over an array would be interpreted.
    """
    key_columns = [name for name in lines.columns if name != "line"]
    # UTF-16 allows slicing n-grams by byte offset without scanning the preceding characters.
    starts = f"sequence(1, greatest(length(units) - {2 * _NGRAM_LENGTH - 1}, 1), 2)"
    hashes = (
        lines.selectExpr(*key_columns, "encode(line, 'UTF-16BE') AS units")
        .selectExpr("*", f"explode_outer({starts}) AS start")
        .selectExpr(
            *key_columns,
            f"xxhash64(substring(units, start, {2 * _NGRAM_LENGTH})) AS hash",
        )
        .selectExpr("*", f"shiftright(hash, {_ARC_BITS}) + {_SAMPLES // 2} AS mark")
    )
    min_hashes = ", ".join(
        f"min(hash) FILTER (WHERE mark = {bin_index})" for bin_index in range(_SAMPLES)
    )
    # An empty bin takes its sample from the next non-empty bin, wrapping around the ring.
    sample = f"coalesce(first, array_min(slice(firsts, mark + 1, {_SAMPLES})), array_min(firsts))"
    packed = " | ".join(
        f"shiftleft(samples[n + {lane}], {16 * lane})" for lane in range(4)
    )
    return (
        hashes.groupBy(key_columns)
        .agg(expr(f"array({min_hashes}) AS firsts"))
        .withColumn(
            "samples",
            expr(
                f"transform(firsts, (first, mark) -> shiftright({sample}, 1) & 65535)"
            ),
        )
        .selectExpr(
            *key_columns,
            f"transform(sequence(0, {_SAMPLES - 1}, 4), n -> {packed}) AS sketch",
        )
    )


def sketch_keys() -> list[Column]:
    """Return the join keys of a ``sketch``, each with its index in the high bits. Keys are negative and never null."""
    keys = []
    for key_index in range(_SAMPLES):
        key = f"{~key_index}L"
        for offset in _KEY_OFFSETS:
            element, lane = divmod((key_index + offset) % _SAMPLES, 4)
            key = f"shiftleft({key}, 16) | (shiftright(sketch[{element}], {16 * lane}) & 65535)"
        keys.append(expr(key))
    return keys
