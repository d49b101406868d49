"""A quality classifier: logistic regression on hashed word n-grams.

Weights are trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). Each shard of the examples trains from the same optimizer state, and the states
are averaged after every epoch (McDonald, Hall and Mann, 2010). The model has a fixed size, so
scoring is a single pass of sparse dot products with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, count, lit, pmod, xxhash64

from terracut.functions.runs import run_offsets, run_indices
from terracut.llm.arrays import (
    encode_binary_column,
    distinct_per_run,
    decode_binary_column,
    slice_batches,
)
from terracut.llm.rows import column
from terracut.llm.words import Words, ngram_hashes
from terracut.operators.joins import prepare_lookup_table
from terracut.sources.scratch import materialize, store_with_metrics

# Hash bits per feature group: unigrams, bigrams, word-shape bigrams and document-level features.
FEATURE_BITS = 18
FEATURE_COUNT = 4 << FEATURE_BITS

EXAMPLES_PER_SHARD = 2_000

# Each shard's state is split into this many stripes for averaging on the executors.
_STRIPES = 32

# Lowercase letters, uppercase letters, digits and non-ASCII bytes each form one class; symbols map to themselves.
_CHAR_SHAPES = np.arange(256, dtype=np.uint64)
_CHAR_SHAPES[ord("a") : ord("z") + 1] = ord("a")
_CHAR_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_CHAR_SHAPES[ord("0") : ord("9") + 1] = ord("0")
_CHAR_SHAPES[0x80:] = 0x80


def _extract_feature_groups(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sparse (row, feature index, value) arrays for each feature group, L2-normalized per text."""

    def hash_features(
        group: int, tokens: np.ndarray, counts: np.ndarray, ngram_size: int
    ) -> tuple[np.ndarray, ...]:
        hashes, counts = ngram_hashes(tokens, counts, ngram_size)
        indices, term_counts, num_distinct = distinct_per_run(
            (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), counts
        )
        rows = run_indices(num_distinct)
        return (
            rows,
            indices + (group << FEATURE_BITS),
            np.sqrt(term_counts / counts[rows]),
        )

    words = Words.of(texts)
    hashes = words.hashes()
    yield (unigrams := hash_features(0, hashes, words.counts, 1))
    yield (bigrams := hash_features(1, hashes, words.counts, 2))
    yield hash_features(
        2,
        _CHAR_SHAPES[words.data[words.starts]] * 256
        + _CHAR_SHAPES[words.data[words.ends - 1]],
        words.counts,
        2,
    )
    # N-grams can't reveal very short or repetitive texts, so add three features for length and lexical diversity.
    diversity = [
        8 * np.bincount(rows, minlength=len(texts)) // (words.counts + 1)
        for rows, _, _ in (unigrams, bigrams)
    ]
    doc_features = np.stack([2 * np.log2(words.counts + 1), *diversity], axis=1) + [
        0,
        100,
        200,
    ]
    yield hash_features(
        3, doc_features.astype(np.uint64).ravel(), np.full(len(texts), 3), 1
    )


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


@dataclass(frozen=True)
class Ftrl:
    """The FTRL-Proximal optimizer.

    ``alpha`` and ``beta`` set the per-coordinate learning rate; ``l1`` and ``l2`` set the regularization.
    The state has two rows: the adjusted gradient sums and the sums of squared gradients.
    """

    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.1

    def weights(self, state: np.ndarray) -> np.ndarray:
        grad_sums, sq_sums = state
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(sq_sums)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update ``state`` in place from one example. ``indices`` must be unique."""
        grad_sums, sq_sums = active_state = state[:, indices]
        weights = self.weights(active_state)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_sq_sums = sq_sums + gradient * gradient
        state[0, indices] = (
            grad_sums
            + gradient
            - (np.sqrt(new_sq_sums) - np.sqrt(sq_sums)) / self.alpha * weights
        )
        state[1, indices] = new_sq_sums


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier with ``FEATURE_COUNT`` weights (4 MiB in total)."""

    weights: np.ndarray

    def score(
        self,
        documents: DataFrame,
        text_column: str = "text",
        score_column: str = "score",
    ) -> DataFrame:
        """Add each document's predicted probability of label 1, using its full text as the only input.

        Null texts are scored as empty. Every row is scored, including duplicates, and an existing
        column named ``score_column`` is overwritten.
        """
        weights_bc = documents.sparkSession.sparkContext.broadcast(self.weights)

        def compute_margins(texts: pa.Array) -> np.ndarray:
            groups = _extract_feature_groups(texts)
            return sum(
                np.bincount(row, weights_bc.value[index] * value, len(texts))
                for row, index, value in groups
            )

        @arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            margins = [
                compute_margins(batch["text"])
                for batch in slice_batches([pa.record_batch({"text": texts})], "text")
            ]
            return pa.array(_sigmoid(np.concatenate([np.zeros(0), *margins])))

        # Mark the UDF nondeterministic so a filter on the score doesn't make the optimizer evaluate it twice.
        return documents.withColumn(
            score_column,
            probability.asNondeterministic()(column(text_column).cast("string")),
        )


def _vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        rows, indices, values = map(
            np.concatenate, zip(*_extract_feature_groups(batch["text"]))
        )
        order = np.argsort(rows, kind="stable")
        lengths = np.bincount(rows, minlength=len(batch))
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "label": batch["label"],
                "indices": encode_binary_column(indices[order], lengths),
                "values": encode_binary_column(
                    values[order].astype(np.float32), lengths
                ),
            }
        )


def _train_epoch(
    vectors: DataFrame, num_shards: int, ftrl: Ftrl, state: np.ndarray
) -> np.ndarray:
    """Train each shard for one epoch starting from ``state`` and return the mean of the resulting states."""
    state_bc = vectors.sparkSession.sparkContext.broadcast(state)

    def train_shard(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by(
            [(name, "ascending") for name in ("draw", "label", "indices")]
        )
        indices, lengths = decode_binary_column(examples["indices"], np.int32)
        values, _ = decode_binary_column(examples["values"], np.float32)
        local_state = state_bc.value.copy()
        offsets = run_offsets(lengths)
        for start, end, label in zip(
            offsets, offsets[1:], examples["label"].to_pylist()
        ):
            ftrl.update(local_state, indices[start:end], values[start:end], label)
        stripes = encode_binary_column(
            local_state.reshape(_STRIPES, -1), np.ones(_STRIPES, np.int64)
        )
        shard = pa.repeat(examples["shard"][0], _STRIPES)
        return pa.table({"shard": shard, "stripe": range(_STRIPES), "state": stripes})

    def average_stripes(stripes: pa.Table) -> pa.Table:
        values, _ = decode_binary_column(stripes.sort_by("shard")["state"], np.float32)
        mean = values.reshape(len(stripes), -1).mean(axis=0)
        return pa.table({"stripe": stripes["stripe"][:1], "state": [mean.tobytes()]})

    sharded = vectors.withColumn("shard", pmod("draw", lit(num_shards)))
    shard_states = sharded.groupBy("shard").applyInArrow(
        train_shard, "shard long, stripe long, state binary"
    )
    mean = sorted(
        shard_states.groupBy("stripe")
        .applyInArrow(average_stripes, "stripe long, state binary")
        .collect()
    )
    state_bc.destroy()
    return np.concatenate(
        [np.frombuffer(row.state, np.float32) for row in mean]
    ).reshape(state.shape)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 16_000,
    epochs: int = 3,
    ftrl: Ftrl = Ftrl(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train a binary classifier on document text, joining ``labels`` to ``documents`` by id.

    At most ``max_examples`` labels are used, sampled by a hash of their id. The model is independent
    of input partitioning. Each epoch collects one 8 MiB state to the driver.

    Labels other than 0 or 1, or with a null or unmatched id, are ignored. Multiple labels for one id
    are averaged, and documents are deduplicated. Null texts are treated as empty. With no training
    examples, all weights are 0 and every score is 0.5.
    """
    key = column(id_column).alias("doc_id")
    labeled = labels.select(
        key, column(label_column).cast("double").alias("label")
    ).filter("label IN (0, 1)")
    labeled = (
        labeled.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(documents.select(key), "doc_id", "semi")
    )
    sampled = (
        labeled.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    texts = documents.select(key, column(text_column).cast("string").alias("text"))
    examples = texts.join(prepare_lookup_table(sampled), "doc_id").distinct()
    vectors = examples.mapInArrow(
        _vectorize, "draw long, label double, indices binary, values binary"
    )
    vectors, metrics = store_with_metrics(materialize, vectors, examples=count("*"))

    state = np.zeros((2, FEATURE_COUNT), np.float32)
    for _ in range(epochs if metrics["examples"] else 0):
        state = _train_epoch(
            vectors, math.ceil(metrics["examples"] / EXAMPLES_PER_SHARD), ftrl, state
        )
    return QualityModel(ftrl.weights(state))
