"""Tests for tokenization and power-of-two sequence packing, using the tokenizer as the reference."""

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from terracut.llm import tokens
from terracut.llm.packing import decompose, pack_documents, write_buckets
from terracut.llm.queries import packed_sequences
from terracut.llm.tokens import TextEncoder, default_tokenizer_path
from terracut.session import create_local_dataframe
from tests.llm.support import TextGenerator

TOKENIZER = Tokenizer.from_file(default_tokenizer_path())
ENCODER = TextEncoder(TOKENIZER.to_str())
FRAGMENTS = [*" \n\t\xa0\x85\u3000aé語😀7.", "  ", "the", "'s", "<|endoftext|>"]


def encode_token_ids(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_matches_tokenizer(encoder, texts, tokenizer=TOKENIZER):
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    assert counts.tolist() == [len(encode_token_ids(text, tokenizer)) for text in texts]
    assert ids.tolist() == [
        token for text in texts for token in encode_token_ids(text, tokenizer)
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_cached_encoding_matches_tokenizer(texts):
    assert_matches_tokenizer(ENCODER, texts)


def test_encoding_matches_after_cache_eviction_and_with_other_tokenizer(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_KNOWN_WORDS", 100)
    for seed in (1, 2, 1):
        assert_matches_tokenizer(ENCODER, [TextGenerator(seed).text(700)])
    other_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    assert_matches_tokenizer(
        TextEncoder(other_tokenizer.to_str()),
        ["Two  Words", None, "é!"],
        other_tokenizer,
    )


def test_decompose_splits_lengths_into_powers_of_two():
    chunks = zip(*(values.tolist() for values in decompose(np.array([21, 1]), 8)))
    assert list(chunks) == [(0, 0, 8), (0, 8, 8), (0, 16, 4), (0, 20, 1), (1, 0, 1)]


def test_packs_each_token_exactly_once_for_edge_case_rows(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice over"),
        (3, "twice over"),
        (4, TextGenerator(1).text(30_000)),
    ]
    documents = create_local_dataframe(
        spark,
        [(*row, "x", 7) for row in rows],
        "doc_id long, text string, ids string, length int",
    )
    packed = pack_documents(documents.repartition(3), max_length=64, end_id=9)
    sequences = sorted(
        write_buckets(packed, tmp_path, "packed").read().collect(),
        key=lambda row: row.sequence_id,
    )

    actual = [
        (row.doc_id, *token)
        for row in sequences
        for token in enumerate(np.frombuffer(row.ids, "<u4"), row.start)
    ]
    expected = [
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate([*encode_token_ids(text), 9])
    ]
    assert Counter(actual) == Counter(expected)
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    lengths = [row.length for row in sequences]
    assert (
        lengths
        == sorted(lengths, reverse=True)
        == [len(row.ids) // 4 for row in sequences]
    )
    assert set(lengths) <= {1, 2, 4, 8, 16, 32, 64}
    assert (tmp_path / "packed" / "length=64").is_dir()
    assert pack_documents(documents.limit(0)).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents, max_length=1000)


def test_packed_sequences_returns_checksum_for_each_chunk(spark, sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ids = {
        row["doc_id"]: np.array([*encode_token_ids(row["text"]), 0], "<u4")
        for row in documents
    }
    packed_counts = Counter()
    result = packed_sequences(spark, sample_dir)
    assert result.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert {data_type for _, data_type in result.dtypes} == {"bigint"}
    for chunk in sorted(result.collect()):
        assert (chunk.start, chunk.doc_tokens, chunk.offset) == (
            packed_counts[chunk.doc_id],
            len(ids[chunk.doc_id]),
            0,
        )
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
