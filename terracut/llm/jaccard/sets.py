"""Build shingle sets sorted by global shingle frequency, rarest first.

Texts are hash-partitioned into shards of bounded size. Each shard sends one partial count per shingle
to the counter bank that the shingle hashes to, and receives the corpus-wide frequency. Even a passage
found in every document therefore costs only one entry per shard. The number of counters scales with
the corpus. Counter collisions only overestimate frequencies, which does not affect the results.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from terracut.functions.runs import run_offsets, run_indices
from terracut.llm.arrays import (
    encode_binary_column,
    distinct_per_run,
    decode_binary_column,
)
from terracut.llm.words import Words, ngram_hashes

SHARD_BYTES = 4 * 1024 * 1024
_SHARDS_PER_TASK = 4

# A counter's index within its bank is serialized as three bytes.
_BANK_BITS = 24
_COUNTERS_PER_TEXT_BYTE = 4

# A token is a shingle hash with its top bits replaced by its log frequency, 2 * log2(count), as a sort key.
_HASH_BITS = np.uint64(58)
_HASH_MASK = np.uint64(2**58 - 1)


def min_required_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the minimum number of shingles each set must share with another to meet the similarity threshold."""
    return -(-sizes * percent // 100)


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated into one array, and the size of each set."""
    words = Words.of(texts, fold_case=True)
    hashes, _, sizes = distinct_per_run(
        *ngram_hashes(words.hashes(), words.counts, shingle_words)
    )
    return hashes, sizes


def _counter_indices(hashes: np.ndarray, num_banks: int) -> np.ndarray:
    bank_ids = (hashes >> np.uint64(32)) * np.uint64(num_banks) >> np.uint64(32)
    return (
        bank_ids << np.uint64(_BANK_BITS) | hashes & np.uint64(2**_BANK_BITS - 1)
    ).view(np.int64)


def _count_shard_shingles(
    shard: pa.Table, shingle_words: int, num_banks: int
) -> pa.Table:
    """Count a shard's shingles, returning the sorted counter indices and their partial counts for each bank."""
    counters, counts = np.unique(
        _counter_indices(
            build_shingle_sets(shard["text"], shingle_words)[0], num_banks
        ),
        return_counts=True,
    )
    bank_ids, lengths = np.unique(counters >> _BANK_BITS, return_counts=True)
    return pa.table(
        {
            "shard": np.full(len(bank_ids), shard["shard"][0].as_py()),
            "bank": bank_ids,
            "counters": encode_binary_column(
                counters.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3], lengths
            ),
            "counts": encode_binary_column(
                np.minimum(counts, 255).astype(np.uint8), lengths
            ),
        }
    )


def _merge_bank_counts(reports: pa.Table) -> pa.Table:
    """Sum a bank's partial counts and return the log frequencies (``commonness``) of each shard's counters."""
    counts, lengths = decode_binary_column(reports["counts"], np.uint8)
    index_bytes = (
        decode_binary_column(reports["counters"], np.uint8)[0]
        .reshape(-1, 3)
        .astype(np.int32)
    )
    _, counter_idx = np.unique(
        index_bytes[:, 0] | index_bytes[:, 1] << 8 | index_bytes[:, 2] << 16,
        return_inverse=True,
    )
    log_freqs = np.minimum(2 * np.log2(np.bincount(counter_idx, counts)), 63).astype(
        np.uint8
    )
    return reports.select(["shard", "bank"]).append_column(
        "commonness", encode_binary_column(log_freqs[counter_idx], lengths)
    )


def tokens_to_family_ids(tokens: np.ndarray) -> np.ndarray:
    """Convert tokens to family IDs by masking out their frequency bits."""
    return (tokens & _HASH_MASK).view(np.int64)


def _assign_families(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Assign each set a family ID: the minimum hash among its tokens of near-median frequency.

    Near duplicates usually get the same ID, since their edits are rarer than the median and boilerplate is more frequent.
    """
    starts = run_offsets(lengths)[:-1]
    log_freqs = (tokens >> _HASH_BITS).view(np.int64)
    is_near_median = (
        np.abs(log_freqs - np.repeat(log_freqs[starts + lengths // 2], lengths)) <= 2
    )
    return np.minimum.reduceat(
        np.where(is_near_median, tokens_to_family_ids(tokens), int(_HASH_MASK)), starts
    )


def _rank_shard_tokens(
    shard: pa.Table,
    frequencies: pa.Table,
    shingle_words: int,
    num_banks: int,
    percent: int,
) -> pa.Table:
    hashes, sizes = build_shingle_sets(shard["text"], shingle_words)
    _, counter_idx = np.unique(_counter_indices(hashes, num_banks), return_inverse=True)
    log_freqs = decode_binary_column(
        frequencies.sort_by("bank")["commonness"], np.uint8
    )[0][counter_idx]
    set_idx = run_indices(sizes)
    is_shared = log_freqs > 0
    shared_counts = np.bincount(set_idx[is_shared], minlength=len(sizes))
    is_candidate = shared_counts >= np.maximum(min_required_overlap(sizes, percent), 1)
    keep_mask = is_shared & is_candidate[set_idx]
    tokens = (
        log_freqs[keep_mask].astype(np.uint64) << _HASH_BITS
        | hashes[keep_mask] & _HASH_MASK
    )
    tokens, _, lengths = distinct_per_run(tokens, shared_counts * is_candidate)
    family_ids = np.zeros(len(sizes), np.int64)
    family_ids[is_candidate] = _assign_families(tokens, lengths[is_candidate])
    return pa.table(
        {
            "set_id": shard["set_id"],
            "copies": shard["copies"],
            "size": sizes,
            "family": pa.array(family_ids, mask=~is_candidate),
            "tokens": encode_binary_column(tokens, lengths),
        }
    )


def build_ranked_sets(
    texts: DataFrame,
    text_bytes: int,
    shingle_words: int,
    percent: int,
    shard_bytes: int,
) -> DataFrame:
    """Return each ``set_id`` with its ``copies``, ``size``, ``family`` and shared ``tokens`` sorted by frequency.

    Shingles that occur in only one text cannot contribute to an overlap and are dropped. A set with
    too few remaining shingles to meet the similarity threshold has no tokens and a null family.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(text_bytes / shard_bytes / _SHARDS_PER_TASK), parallelism
    )
    num_banks = max(
        math.ceil(text_bytes * _COUNTERS_PER_TEXT_BYTE / 2**_BANK_BITS),
        _SHARDS_PER_TASK * parallelism,
    )
    sharded_texts = texts.withColumn(
        "shard", pmod(xxhash64("set_id"), lit(num_partitions * _SHARDS_PER_TASK))
    )
    # The counting and ranking passes both reuse this shuffle.
    shards = sharded_texts.repartition(num_partitions, "shard").groupBy("shard")
    partial_counts = shards.applyInArrow(
        lambda shard: _count_shard_shingles(shard, shingle_words, num_banks),
        "shard long, bank long, counters binary, counts binary",
    )
    frequencies = partial_counts.groupBy("bank").applyInArrow(
        _merge_bank_counts, "shard long, bank long, commonness binary"
    )
    return shards.cogroup(
        frequencies.repartition(num_partitions, "shard").groupBy("shard")
    ).applyInArrow(
        lambda shard, shard_frequencies: _rank_shard_tokens(
            shard, shard_frequencies, shingle_words, num_banks, percent
        ),
        "set_id long, copies long, size long, family long, tokens binary",
    )
