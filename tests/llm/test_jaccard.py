"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terracut.llm.jaccard import drop_near_duplicates, jaccard_join
from terracut.llm.jaccard.index import probe_posting_lists
from terracut.llm.jaccard.lots import SetChunk, compare_lots
from terracut.llm.jaccard.sets import build_shingle_sets
from terracut.llm.queries import near_duplicate_groups
from terracut.session import create_local_dataframe
from tests.llm.support import (
    TextGenerator,
    assert_matches_expected_sql,
    reference_components,
)
from tests.support.compare import assert_same_rows

SCHEMA = "doc_id long, text string, size string, original int"


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_solution(texts, width, percent):
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    pairs = (
        pair
        for pair in combinations(sets, 2)
        if not sets[pair[0]].isdisjoint(sets[pair[1]])
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    components = reference_components(sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(shingle_set), components[doc_id], degrees[doc_id])
        for doc_id, shingle_set in sets.items()
    ]


def generate_overlapping_texts(generator):
    """Generate a near-duplicate cluster, an edit chain, exact duplicates, texts sharing passages, and edge cases."""
    base = generator.text(120)
    long_text = generator.text(30_000)
    passages = [generator.text(generator.randint(5, 60)) for _ in range(7)]
    chain = [generator.text(90)]
    for _ in range(30):
        chain.append(generator.edited(chain[-1], 2))
    return [
        *(generator.edited(base, generator.randint(0, 4)) for _ in range(150)),
        *chain,
        *[chain[3]] * 20,
        *(
            " ".join(
                [
                    *generator.sample(passages, 3),
                    generator.text(generator.randint(0, 15)),
                ]
            )
            for _ in range(120)
        ),
        *(
            long_text,
            generator.edited(long_text, 300),
            long_text[: len(long_text) // 2],
        ),
        *(
            None,
            None,
            "",
            " \t\n",
            "one",
            "ONE\n",
            "É",
            "é",
            "a b c d",
            "a b c d e",
            "a\xa0b",
        ),
        *("p q r s t u v", "p q r s t u v w", "x " * 6, "x " * 600),
    ]


@pytest.mark.parametrize(
    ("width", "percent", "options"),
    [
        (5, 75, {"lot_size": 9, "shard_bytes": 9000}),
        (2, 50, {}),
        (4, 80, {"lot_size": 7, "count_links": False}),
    ],
)
def test_link_counts_and_components_match_brute_force(spark, width, percent, options):
    generator = TextGenerator(width)
    corpus = generate_overlapping_texts(generator)
    texts = dict(zip(generator.sample(range(-500, 500), len(corpus)), corpus))
    rows = [*texts.items(), *list(texts.items())[:40], (None, corpus[0])]
    documents = create_local_dataframe(
        spark, [(*row, "extra", 1) for row in rows], SCHEMA
    )
    num_columns = 4 if options.get("count_links", True) else 3
    expected = [
        row[:num_columns] for row in brute_force_solution(texts, width, percent)
    ]
    assert_same_rows(jaccard_join(documents, width, percent, **options), expected)


def test_dense_cluster_skips_pairwise_comparison(spark):
    generator = TextGenerator(1)
    base, comparisons = generator.text(200), []
    documents = create_local_dataframe(
        spark,
        [(doc_id, generator.edited(base, 1), None, None) for doc_id in range(3000)],
        SCHEMA,
    )

    def compare_lots_spy(*args):
        comparisons.append(compare_lots(*args))
        return comparisons[-1]

    with mock.patch("terracut.llm.jaccard.join.compare_lots", compare_lots_spy):
        result = jaccard_join(documents, lot_size=100)
    assert result.select("component_id", "n_links").distinct().collect() == [(0, 2999)]
    assert comparisons[0].isEmpty()


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    expected = [
        (1, "a b", "x", 1),
        (1, "a b", "x", 1),
        (None, "a b", None, 2),
        (4, None, "z", 3),
        (5, None, "z", None),
    ]
    assert_same_rows(
        drop_near_duplicates(
            create_local_dataframe(spark, [(2, "A  b", "y", 0), *expected], SCHEMA)
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_local_dataframe(spark, [], SCHEMA)).count() == 0


def test_query_matches_expected_sql(spark, sample_dir):
    assert_matches_expected_sql(
        near_duplicate_groups(spark, sample_dir), "near_duplicate_groups", sample_dir
    )


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aA\0é \n\x0b\x1c", max_size=60)), st.integers(1, 5)
)
def test_distinct_shingles_have_distinct_hashes(texts, width):
    hashes, sizes = build_shingle_sets(pa.array(texts, pa.string()), width)
    sets = [shingles(text, width) for text in texts]
    assert sizes.tolist() == list(map(len, sets))
    assert len(set(hashes)) == len(set().union(*sets))


SETS = st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=6)


@settings(deadline=None)
@given(SETS, SETS)
def test_pivot_based_overlaps_match_intersection_sizes(left_sets, right_sets):
    def build_chunk(sets):
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        return SetChunk.load(
            SetChunk.of(
                sizes,
                sizes,
                sizes,
                np.concatenate([sorted(shingle_set) for shingle_set in sets]),
                sizes,
            ).stored()
        )

    assert build_chunk(left_sets).overlaps(build_chunk(right_sets)).tolist() == [
        [len(a & b) for b in right_sets] for a in left_sets
    ]


def test_block_skipping_preserves_all_candidate_pairs():
    postings = np.random.default_rng(1).integers(0, [40, 900, 12, 12], (1200, 4))
    actual = {
        tuple(pair.values())
        for batch in probe_posting_lists(*postings.T)
        for pair in batch.to_pylist()
    }
    same_key_pairs = (
        pair for pair in combinations(postings.tolist(), 2) if pair[0][0] == pair[1][0]
    )
    assert actual == {
        tuple(sorted((a[1], b[1])))
        for a, b in same_key_pairs
        if a[1] != b[1] and a[2] <= b[3] and b[2] <= a[3]
    }
