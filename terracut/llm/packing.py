"""Pack documents into training sequences by power-of-two decomposition.

Each document is split into chunks whose lengths match the set bits of its token count, and chunks of
equal length form a bucket (Pouransari et al., "Dataset Decomposition", 2024). Each chunk is a complete
sequence, so sequences never cross document boundaries or need padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, make_valid_utf8

from terracut.functions.runs import run_offsets
from terracut.llm.arrays import encode_binary_column, concat_ranges, slice_batches
from terracut.llm.rows import column
from terracut.llm.tokens import TextEncoder, default_tokenizer_path
from terracut.operators.joins import prepare_lookup_table
from terracut.operators.ordering import with_exclusive_running_total
from terracut.sources.folders import Location
from terracut.sources.parquet import Output, write_parquet
from terracut.sources.scratch import materialize

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, writer long, number long"


def decompose(
    token_counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, start offset and length of each chunk, longest first within each document."""
    lengths = max_length >> np.arange(max_length.bit_length())
    chunk_counts = token_counts[:, None] // lengths
    chunk_counts[:, 1:] %= 2
    doc_index, bucket = np.divmod(
        np.repeat(np.arange(chunk_counts.size), chunk_counts.ravel()), len(lengths)
    )
    return (
        doc_index,
        run_offsets(lengths[bucket])[:-1] - run_offsets(token_counts)[doc_index],
        lengths[bucket],
    )


def _tokenize_and_split(
    texts: DataFrame, tokenizer_path: Location, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize texts and split them into chunks, with a sequential ``number`` per partition and chunk length."""
    spark = texts.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        spark.read.text(str(tokenizer_path), wholetext=True).first().value
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        running_counts = np.zeros(max_length + 1, np.int64)
        for batch in slice_batches(batches, "text"):
            encoder = encoder or TextEncoder(tokenizer_json.value)
            token_ids, token_counts = encoder.encode(batch["text"])
            token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id)
            token_counts = token_counts + 1
            doc_index, start, length = decompose(token_counts, max_length)
            batch_counts = np.bincount(length, minlength=len(running_counts))
            chunk_index = np.empty_like(length)
            chunk_index[np.argsort(length, kind="stable")] = concat_ranges(
                running_counts, batch_counts
            )
            running_counts += batch_counts
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "start": start,
                    "length": length,
                    "doc_tokens": token_counts[doc_index],
                    "ids": encode_binary_column(
                        token_ids.astype("<u4", copy=False), length
                    ),
                    "writer": np.full(len(length), TaskContext.get().partitionId()),
                    "number": chunk_index,
                }
            )

    return texts.mapInArrow(tokenize_partition, _PIECES_SCHEMA)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: Location | None = None,
    max_length: int = 1024,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into sequences of power-of-two lengths.

    Returns one row per sequence: ``sequence_id``, ``length`` (also its bucket), ``ids`` (little-endian
    unsigned 32-bit), and the ``doc_id``, ``start`` and ``doc_tokens`` of its source document.
    Sequence ids are contiguous from 0 and ordered by bucket, longest first, so any id range within a
    bucket is a batch of equal-length sequences. Tokens are materialized once, and sequence ids are
    derived from per-partition counts.

    A null or empty text produces only ``end_id``. Every input row is packed, including rows with null
    or duplicate ids, so upsampled copies from a mix are preserved. Other columns are ignored. Empty
    input produces empty output.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    texts = documents.select(
        column(id_column).cast("long").alias("doc_id"),
        make_valid_utf8(column(text_column)).alias("text"),
    )
    chunks = materialize(
        _tokenize_and_split(
            texts, tokenizer_path or default_tokenizer_path(), max_length, end_id
        )
    )
    groups = chunks.groupBy("length", "writer").count()
    groups = with_exclusive_running_total(
        groups, [], [desc("length"), "writer"], "count", "first_id"
    ).drop("count")
    return chunks.join(prepare_lookup_table(groups), ["length", "writer"]).select(
        expr("first_id + number AS sequence_id"),
        "length",
        "ids",
        "doc_id",
        "start",
        "doc_tokens",
    )


def write_buckets(sequences: DataFrame, folder: Location, name: str) -> Output:
    """Write packed sequences partitioned by ``length``, so a data loader can read batches from each bucket."""
    return write_parquet(sequences, folder, name, partition_by=["length"])
