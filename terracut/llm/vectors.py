"""Block-partitioned vector search of a corpus table for a table of queries.

The corpus is split into shards and the queries into blocks, both of bounded size. Rows are
hash-partitioned by id so that duplicate vectors do not cause skew. Every block is searched
against every shard, and the per-shard top results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, size, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terracut.llm.rows import column
from terracut.operators.ordering import top_n_per_key
from terracut.sources.scratch import materialize, store_with_metrics

# Target number of vector components per shard or block: 32 MiB as doubles.
BLOCK_COMPONENTS = 4 * 1024 * 1024

# Minimum parallelism for a small corpus. Extra shards replicate only the queries; extra blocks replicate the corpus.
_MIN_SHARDS = 8

# Takes a block of queries and a shard sorted by id, and yields the result columns for each query.
ShardSearch = Callable[[pa.Table, pa.Table], Iterator[tuple[np.ndarray, ...]]]


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return the ``id``, ``vector`` and ``dimension`` of rows with a non-null id and a non-empty, finite vector.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    vectors = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    valid = vectors.where(
        "id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> abs(x) < double('inf'))"
    )
    return (
        valid.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dimension", size("vector"))
    )


@dataclass(frozen=True)
class VectorTable:
    """Materialized vectors and their total component count."""

    rows: DataFrame
    components: int

    @classmethod
    def store(cls, vectors: DataFrame) -> VectorTable:
        df, metrics = store_with_metrics(
            materialize, vectors, components=F.sum("dimension")
        )
        return cls(df, metrics["components"] or 0)


def to_vector_matrix(table: pa.Table) -> np.ndarray:
    """Convert the ``vector`` column to a float64 matrix. All vectors must have the same dimension."""
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def best(rows: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` row indices and their scores, highest score first. Ties go to the lower index."""
    if len(rows) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        rows = rows[is_candidate]
        scores = scores[is_candidate]
    order = np.argsort(rows)
    order = order[np.argsort(-scores[order], kind="stable")[:k]]
    return rows[order], scores[order]


def search_in_blocks(
    queries: VectorTable,
    corpus: VectorTable,
    search_shard: ShardSearch,
    score_ddl: str,
    k: int,
    block_components: int,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and the ``score_ddl`` columns.

    ``score_ddl`` must start with ``score``. A query is only compared with vectors of the same dimension.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    schema = StructType.fromDDL(f"query_id long, vec_id long, {score_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return arrow_schema.empty_table()
        shard = shard.sort_by("id")
        rows, *values = zip(*search_shard(block, shard))
        query_ids = np.repeat(block["id"].to_numpy(), list(map(len, rows)))
        columns = [
            query_ids,
            shard["id"].take(np.concatenate(rows)),
            *map(np.concatenate, values),
        ]
        return pa.table(columns, schema=arrow_schema)

    num_shards = max(math.ceil(corpus.components / block_components), _MIN_SHARDS)
    num_blocks = max(math.ceil(queries.components / block_components), 1)

    def partition_and_replicate(
        df: DataFrame,
        bucket_column: str,
        num_buckets: int,
        replica_column: str,
        num_replicas: int,
    ):
        df = df.withColumn(bucket_column, pmod(xxhash64("id"), lit(num_buckets)))
        df = df.withColumn(
            replica_column, expr(f"explode(sequence(0L, {num_replicas - 1}L))")
        )
        keys = ["shard", "block", "dimension"]
        return df.repartition(4 * num_shards * num_blocks, *keys).groupBy(*keys)

    query_groups = partition_and_replicate(
        queries.rows, "block", num_blocks, "shard", num_shards
    )
    candidates = query_groups.cogroup(
        partition_and_replicate(corpus.rows, "shard", num_shards, "block", num_blocks)
    ).applyInArrow(search_cogroup, schema)
    top_k = top_n_per_key(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("position").alias("rank"), *schema.names[1:])
