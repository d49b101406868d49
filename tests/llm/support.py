"""Shared test helpers: synthetic text and vectors, and reference implementations."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from terracut import llm
from terracut.plans.expected import load_expected_queries
from terracut.session import create_local_dataframe
from tests.support.compare import assert_same_rows, to_tuples


class TextGenerator(random.Random):
    """Random generator for synthetic words and text."""

    def word(self) -> str:
        return "".join(
            self.choices("abcdefghijklmnopqrstuvwxyzéñ", k=self.randint(2, 11))
        )

    def words(self, count: int) -> list[str]:
        return [self.word() for _ in range(count)]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, num_edits: int) -> str:
        """Return the text with random word substitutions, insertions or deletions."""
        words = text.split(" ")
        for _ in range(num_edits):
            pos, (num_deleted, num_inserted) = self.randrange(len(words)), self.choice(
                [(1, 1), (0, 1), (1, 0)]
            )
            words[pos : pos + num_deleted] = self.words(num_inserted)
        return " ".join(words)


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(component) for node, component in components.items()}


INVALID_VECTORS = [
    *enumerate([None, [], [1.0, None], [np.nan, 1.0], [np.inf, 1.0]], 900),
    (None, [1.0, 1.0]),
]


def create_vector_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of IDs and vectors, with extra columns that collide with internal column names."""
    rows = [(vec_id, vector, "extra", -1) for vec_id, vector in rows]
    return create_local_dataframe(
        spark, rows, "vec_id long, embedding array<float>, score string, id long"
    )


def assert_matches_expected_sql(
    result: DataFrame, query_name: str, data_dir: str
) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(
            load_expected_queries(Path(llm.__file__).parent)[query_name]
        ).to_arrow_table()
    actual = result.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, to_tuples(expected))
