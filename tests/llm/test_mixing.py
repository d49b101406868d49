"""Test source mixing against targets computed with exact rational arithmetic."""

import math
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from terracut.llm.mixing import SourceMix, weights_from_table, weights_from_pattern
from terracut.llm.queries import source_mix
from terracut.session import create_local_dataframe
from tests.support.compare import assert_same_rows, to_tuples

SCHEMA = "doc_id long, source string, text string, rate string, size string"


def exact_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {}
    while True:
        budget_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        targets |= {
            source: 3 * sizes[source]
            for source in capped_sources
            if weights.pop(source)
        }


def word_totals(sources_and_texts):
    totals = Counter()
    for source, text in sources_and_texts:
        totals[source] += len((text or "").encode().split())
    return totals


def test_targets_are_capped_and_copy_counts_match_sampling_rates(spark):
    counts = {"B": 2, "a": 3000, "b": 150, "c": 400, "\uffff": 900, "😀": 600, None: 30}
    texts = [
        (source, "one\xa0word two\x0bthree")
        for source, count in counts.items()
        for _ in range(count)
    ]
    texts += [("", None), ("", " "), ("a", "long " * 3000)]
    rows = [(doc_id, *text, "x", None) for doc_id, text in enumerate(texts)]
    rows += [rows[0], (None, *rows[0][1:])]
    documents = create_local_dataframe(spark, rows, SCHEMA)
    sizes = word_totals(row[1:3] for row in rows)
    mix = SourceMix(documents, weights_from_pattern([5, 2, 1]))
    targets = exact_targets(sizes)
    sampled_sizes = Counter()

    plan = mix.plan().collect()
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
        sampled_sizes[row.source] += row.copies * row.size
    assert sampled_sizes == pytest.approx(
        {source: float(target) for source, target in targets.items()}, rel=0.3
    )
    copies = {row.doc_id: row.copies for row in plan}
    assert_same_rows(
        mix.documents(),
        [(*row, copy_index) for row in rows for copy_index in range(copies[row[0]])],
    )
    assert_same_rows(
        SourceMix(documents.repartition(7), weights_from_pattern([5, 2, 1])).plan(),
        map(tuple, plan),
    )


def test_extra_copy_probability_equals_fractional_part_of_rate(spark):
    documents = spark.range(30_000).selectExpr(
        "id AS doc_id", "string(id % 3) AS source"
    )
    weights = create_local_dataframe(
        spark, [("0", 3.0), ("1", 1.0), ("gone", 9.0)], "source string, weight double"
    )
    plan = SourceMix(
        documents, weights_from_table(weights), seeds=[4], size=lit(10)
    ).plan()
    assert dict(to_tuples(plan.groupBy("source").avg("copies"))) == pytest.approx(
        {"0": 2.25, "1": 0.75, "2": 0}, abs=0.02
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        SourceMix(create_local_dataframe(spark, [], SCHEMA), weights_from_pattern([1]))
        .documents()
        .count()
        == 0
    )


def test_query_meets_all_targets_within_tolerance(spark, sample_dir):
    documents = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["source", "text"]
    )
    result = source_mix(spark, sample_dir)
    columns = "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint"
    assert result.schema[:5].simpleString() == f"struct<{columns}>"
    assert result.count() == len(documents)
    targets = {
        source: float(target)
        for source, target in exact_targets(word_totals(to_tuples(documents))).items()
    }
    assert dict(to_tuples(result.groupBy("source").sum("taken"))) == pytest.approx(
        targets, rel=0.1
    )
