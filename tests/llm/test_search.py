"""Tests for inner product and cosine similarity search against a brute-force reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from terracut.llm.cross_polytope import (
    CrossPolytopeIndex,
    CrossPolytopes,
    hadamard_transform,
)
from terracut.llm.queries import highest_inner_products, nearest_by_cosine
from terracut.llm.threshold_search import SortedLists, top_inner_products
from tests.llm.support import (
    INVALID_VECTORS,
    assert_matches_expected_sql,
    create_vector_df,
)
from tests.support.compare import assert_same_rows, to_tuples


def cosine(a, b):
    return float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))


def integer_product(a, b):
    exact_product = sum(
        int(np.floor(256 * x)) * int(np.floor(256 * y)) for x, y in zip(a, b)
    )
    return max(min(exact_product, 2**63 - 1), -(2**63))


def brute_force_neighbours(vectors, similarity_fn, every=50):
    for query_id in (vec_id for vec_id in vectors if vec_id % every == 0):
        query = vectors[query_id]
        candidate_ids = (
            vec_id
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        )
        ranked = sorted(
            (-similarity_fn(query, vectors[candidate_id]), candidate_id)
            for candidate_id in candidate_ids
        )
        for rank, (negated_score, vec_id) in enumerate(ranked[:5], 1):
            yield query_id, rank, vec_id, -negated_score


def generate_skewed_vectors():
    """Generate vectors where a third are identical and a few have a different dimension."""
    samples = np.random.default_rng(1).normal(size=(600, 20)).astype(np.float32)
    samples[::3] = samples[0]
    return dict(enumerate(samples.tolist())) | {
        700: [1.0, 0.5],
        701: [-1.0, -0.5],
        702: [2.0, 1.0],
        750: [3.0],
    }


def assert_neighbour_recall(actual, vectors, every):
    expected = list(brute_force_neighbours(vectors, cosine, every))
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == pytest.approx(cosine(vectors[a], vectors[b]), abs=1e-12)
        for a, _, b, score in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_inner_products_are_exact_across_shards(spark):
    extreme_vectors = {
        810: [2.0**100, 1.0, -1.0],
        820: [2.0**20, 2.0**19, 3.0],
        821: [1.0] * 3,
    }
    vectors = generate_skewed_vectors() | extreme_vectors | {800: [0.0] * 20}
    vectors_df = create_vector_df(
        spark, [*vectors.items(), (3, vectors[3]), (10, vectors[10]), *INVALID_VECTORS]
    )
    actual = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, block_components=4000
    )
    assert_same_rows(actual, brute_force_neighbours(vectors, integer_product, every=10))


def test_threshold_search_terminates_early():
    vectors = np.floor(np.random.default_rng(2).pareto(1.5, (20_000, 6)) * 100) * [
        1,
        1,
        -1,
        1,
        1,
        1,
    ]
    index = SortedLists(vectors)
    query = np.array([3.0, 0, -2, 1, 5, 1])
    rows, _ = index.top(query, 5, np.zeros(len(vectors), bool))
    assert rows.tolist() == np.argsort(-(vectors @ query))[:5].tolist()
    assert index.rows_scored < len(vectors) / 20


def test_highest_inner_products_matches_reference_sql(spark, sample_dir):
    assert_matches_expected_sql(
        highest_inner_products(spark, sample_dir), "highest_inner_products", sample_dir
    )


def test_hadamard_transform_matches_matrix_definition():
    matrix = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard_transform(np.eye(16)), np.array(matrix) / 4)


def test_probes_return_query_buckets_and_all_nearby_buckets():
    hash_family = CrossPolytopes(tables=3)
    (affinities,) = hash_family.affinities(
        np.random.default_rng(3).normal(size=(1, 16)) / 4
    )
    buckets = np.arange(3 * 32 * 32)
    nearby_buckets = buckets[hash_family.nearness(affinities[0], buckets) >= 0.6]
    assert 3 < len(nearby_buckets) < len(buckets) / 4
    assert set(hash_family.probes(affinities[0], 0.6)) == {
        *nearby_buckets,
        *hash_family.keys(affinities)[0],
    }
    assert set(hash_family.probes(affinities[0], 9)) == set(
        hash_family.keys(affinities)[0]
    )


def test_finds_neighbours_across_shards(spark):
    high_dim_vectors = (
        np.random.default_rng(4).normal(size=(4, 3000)).astype(np.float32)
    )
    vectors = generate_skewed_vectors() | dict(
        enumerate(high_dim_vectors.tolist(), 760)
    )
    vectors_df = create_vector_df(
        spark, [*vectors.items(), (3, vectors[3]), (800, [0.0] * 20), *INVALID_VECTORS]
    )
    index = CrossPolytopeIndex(vectors_df, block_components=4000)
    queries = vectors_df.filter("vec_id % 2 = 0")
    actual = to_tuples(
        index.search(queries, least_nearness=index.calibrate(queries, sample_size=60))
    )
    assert_neighbour_recall(actual, vectors, every=2)
    assert [row[2] for row in sorted(actual) if row[0] in (6, 700)] == [
        0,
        3,
        9,
        12,
        15,
        702,
        701,
    ]


def test_nearest_by_cosine_meets_recall_target(spark, sample_dir):
    vectors = dict(
        to_tuples(
            pq.read_table(
                f"{sample_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
            )
        )
    )
    result = nearest_by_cosine(spark, sample_dir)
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert_neighbour_recall(to_tuples(result), vectors, every=50)


def test_empty_queries_or_corpus_return_no_rows(spark):
    vectors_df = create_vector_df(spark, [(1, [1.0])])
    empty_df = create_vector_df(spark, [])
    assert (
        top_inner_products(vectors_df, empty_df).count()
        == top_inner_products(empty_df, vectors_df).count()
        == 0
    )
    assert (
        CrossPolytopeIndex(empty_df).search(vectors_df).count()
        == CrossPolytopeIndex(vectors_df).search(empty_df).count()
        == 0
    )
