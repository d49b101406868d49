"""Vectorized 64-bit hashing of the words and word n-grams in a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from terracut.functions.runs import run_offsets
from terracut.llm.arrays import concat_ranges, get_bytes_and_offsets

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges in ``data`` with a word count per text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, fold_case: bool = False) -> Words:
        """Split texts into words. Null texts have no words, and ``fold_case`` lowercases only A-Z."""
        data, offsets = get_bytes_and_offsets(texts)
        if fold_case:
            data = data | (data - np.uint8(ord("A")) < 26) * np.uint8(0x20)
        in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
        mid_word = np.zeros(len(data) + 1, bool)
        mid_word[1:-1] = in_word[:-1] & in_word[1:]
        mid_word[offsets] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        return cls(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))

    def hashes(self) -> np.ndarray:
        """Hash each word in full, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * _STEP
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        if len(long_words := np.flatnonzero(lengths > 8)):
            tail_counts = (lengths[long_words] - 1) // 8
            word_indices = np.repeat(long_words, tail_counts)
            chunk_offsets = 8 * concat_ranges(1, tail_counts)
            tail_hashes = hash_chunks(
                self.starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            )
            hashes[long_words] = mix64(
                hashes[long_words]
                + np.add.reduceat(tail_hashes, run_offsets(tail_counts)[:-1])
            )
        return hashes


def ngram_hashes(
    word_hashes: np.ndarray, word_counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all word n-grams and the n-gram count of each text.

    A text with fewer than ``n`` words yields one n-gram of all its words. A text with no words yields none.
    """
    padding = n - 1
    starts = run_offsets(word_counts + padding)
    padded = np.zeros(starts[-1] + padding, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    window_hashes = np.full(starts[-1], n, np.uint64)
    for offset in range(n):
        window_hashes *= _STEP
        window_hashes += padded[offset : offset + len(window_hashes)]
    ngram_counts = np.where(word_counts > 0, np.maximum(word_counts - padding, 1), 0)
    return mix64(window_hashes[concat_ranges(starts[:-1], ngram_counts)]), ngram_counts
