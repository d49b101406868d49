"""Tests for the quality classifier's held-out accuracy and FTRL update rule."""

import math
import zlib

import numpy as np
import pytest

from terracut.llm.quality import Ftrl, train_quality_model
from terracut.llm.queries import quality_scores
from terracut.session import create_local_dataframe
from terracut.sources.tables import read_table
from tests.llm.support import TextGenerator

DOCUMENTS = "doc_id long, text string, score string, label string"
LABELS = "doc_id long, quality int"


def test_predicts_held_out_labels(spark, sample_dir):
    result = quality_scores(spark, sample_dir)
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = result.join(
        read_table(spark, sample_dir, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == read_table(spark, sample_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label, min_recall in ((1, 0.98), (0, 0.8)):
        hits = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert np.mean(hits) >= min_recall


def test_ftrl_update_matches_formula():
    ftrl = Ftrl(alpha=2, beta=1, l1=0.1, l2=0.5)
    state = np.zeros((2, 3))
    ftrl.update(state, np.array([0, 2]), np.array([1.0, 0.1]), 1)
    weight = (0.5 - 0.1) / ((1 + 0.5) / 2 + 0.5)
    assert ftrl.weights(state).tolist() == pytest.approx([weight, 0, 0])

    ftrl.update(state, np.array([0]), np.array([1.0]), 0)
    gradient = 1 / (1 + math.exp(-weight))
    grad_sq_sum = 0.25 + gradient**2
    assert state[:, 0].tolist() == pytest.approx(
        [gradient - 0.5 - (math.sqrt(grad_sq_sum) - 0.5) / 2 * weight, grad_sq_sum]
    )


def test_model_is_independent_of_partitioning_and_scores_edge_case_rows(spark):
    generator = TextGenerator(1)
    # Every fourth text is deliberately corrupted and labelled as low quality.
    texts = [
        generator.text(20).replace(" ", " " if doc_id % 4 else "$$ ")
        for doc_id in range(2100)
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id"), (-1, None), (-2, "")]
    documents = create_local_dataframe(
        spark, [(*row, "x", "y") for row in rows], DOCUMENTS
    )
    edge_case_labels = [(None, 1), (-1, 0), (-2, None), (-3, 1), (1, 7), (2, 1)]
    labels = create_local_dataframe(
        spark,
        [*((doc_id, min(doc_id % 4, 1)) for doc_id in range(2100)), *edge_case_labels],
        LABELS,
    )
    model = train_quality_model(documents, labels, epochs=1)
    assert np.array_equal(
        model.weights,
        train_quality_model(documents.repartition(5), labels, epochs=1).weights,
    )

    corrupted_with_clean_prefix = (
        generator.text(2000) + " " + generator.text(200_000).replace(" ", "$$ ")
    )
    unseen_texts = [
        generator.text(20),
        corrupted_with_clean_prefix,
        None,
        "",
        "x" * 100_000,
    ]
    scored = model.score(
        create_local_dataframe(
            spark, [(None, text, "x", "y") for text in unseen_texts], DOCUMENTS
        )
    )
    clean_score, corrupted_score, null_score, empty_score, long_word_score = (
        row.score for row in scored.collect()
    )
    assert (
        clean_score > 0.9
        and corrupted_score < 0.3
        and null_score == empty_score
        and 0 < long_word_score < 1
    )


def test_score_is_one_half_without_training_data(spark):
    documents = create_local_dataframe(spark, [(1, "some text", None, None)], DOCUMENTS)
    model = train_quality_model(
        documents.limit(0), create_local_dataframe(spark, [], LABELS)
    )
    assert model.score(documents).first().score == 0.5
    assert model.score(documents.limit(0)).count() == 0
