"""Batch tokenization with a per-task cache, so that repeated words are tokenized only once."""

from __future__ import annotations

import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from terracut.functions.runs import run_offsets
from terracut.llm.arrays import (
    encode_binary_column,
    concat_ranges,
    get_bytes_and_offsets,
)
from terracut.sources.folders import join

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A task clears its word cache once it exceeds this many entries.
MAX_KNOWN_WORDS = 750_000
_WORDS_PER_CALL = 256


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level tokenizer under ``$TOKENIZER_DIR``."""
    return join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces that follow a visible one- or two-byte character.

    No byte-level token crosses these boundaries.
    """
    mask = np.zeros(len(data) + 1, bool)
    mask[1:] = data - np.uint8(0x21) < 0x5E
    mask[2:] |= data[:-1] - np.uint8(0xC3) < 0x1D
    mask[:-1] &= data == 0x20
    return mask


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )


class TextEncoder:
    """A batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer encodes each word independently of its context, so token ids are cached
    per word. Any other tokenizer encodes the full texts without caching.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_words = _splits_at_words(tokenizer)
        sizes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.zeros(max(sizes) + 1, np.int64)
        self._token_bytes[list(sizes)] = list(sizes.values())
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, np.uint32)
        self._counts = np.zeros(0, np.int64)

    def _encode_one(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids

    def _learn(self, words: pa.Array) -> None:
        """Tokenize new words in batches and cache their ids. Word boundaries are recovered from token byte lengths."""
        data, offsets = get_bytes_and_offsets(words)
        is_boundary = ~_word_starts(data)[offsets]
        is_boundary[::_WORDS_PER_CALL] = is_boundary[-1] = True
        text = data.tobytes()
        batches = (
            self._encode_one(text[start:end])
            for start, end in pairwise(offsets[is_boundary].tolist())
        )
        ids = np.fromiter(chain.from_iterable(batches), np.uint32)
        counts = np.diff(np.searchsorted(run_offsets(self._token_bytes[ids]), offsets))
        self._ids, self._counts = np.concatenate([self._ids, ids]), np.concatenate(
            [self._counts, counts]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Null texts have no tokens."""
        data, offsets = get_bytes_and_offsets(texts)
        if not self._by_words:
            encoded = [
                self._encode_one(data[start:end].tobytes())
                for start, end in pairwise(offsets)
            ]
            return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
                map(len, encoded), np.int64
            )

        if len(self._words) > MAX_KNOWN_WORDS or len(self._ids) > 8 * MAX_KNOWN_WORDS:
            self._forget()
        is_boundary = _word_starts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        num_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, encode_binary_column(data, np.diff(boundaries))]
        ).dictionary_encode()
        self._words = dict_array.dictionary
        self._learn(self._words[num_cached:])
        word_indices = dict_array.indices.to_numpy()[num_cached:]
        counts = self._counts[word_indices]
        ids = self._ids[concat_ranges(run_offsets(self._counts)[word_indices], counts)]
        return ids, np.diff(run_offsets(counts)[np.searchsorted(boundaries, offsets)])
