"""Exact top-k search by integer inner product, using Fagin's threshold algorithm.

Each shard keeps one sorted list of rows per dimension. A query scans all lists in parallel, computes
the full score of each row it sees, and stops once its k-th result exceeds the threshold: the score
of the values at the current scan depth (Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for
Middleware", 2001). Pruning is most effective on skewed or sparse vectors and least effective on
dense, uniformly distributed ones, where nearly every row is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from terracut.llm.vectors import (
    BLOCK_COMPONENTS,
    VectorTable,
    best,
    to_vector_matrix,
    search_in_blocks,
    select_valid_vectors,
)

_INT64_INFO = np.iinfo(np.int64)
_FLOAT64_MAX = np.finfo(np.float64).max


class SortedLists:
    """An index over integer vectors, with one list of row indices per dimension in descending order of value."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lists = np.stack(
            [np.argsort(-values).astype(np.int32) for values in vectors.T]
        )
        self.rows_scored = 0

    def top(
        self, query: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` rows, skipping those in the ``excluded`` mask."""
        if not query.any():
            rows = np.flatnonzero(~excluded)[:k]
            return rows, np.zeros(len(rows), query.dtype)
        # Scan a list in reverse if its query component is negative, and skip it if the component is zero.
        positive_dims = np.flatnonzero(query > 0)
        negative_dims = np.flatnonzero(query < 0)
        active_dims = np.concatenate([positive_dims, negative_dims])
        rows = np.zeros(0, np.int64)
        scores = np.zeros(0, query.dtype)
        seen, depth = excluded.copy(), 0
        while not seen.all():
            window = slice(depth, depth := 2 * depth + k)
            candidates = np.concatenate(
                [
                    self.lists[positive_dims, window],
                    self.lists[:, ::-1][negative_dims, window],
                ]
            )
            previously_seen = seen.copy()
            seen[candidates] = True
            new_rows = np.flatnonzero(seen & ~previously_seen)
            self.rows_scored += len(new_rows)
            rows, scores = best(
                np.append(rows, new_rows),
                np.append(scores, self.vectors[new_rows] @ query),
                k,
            )
            # The comparison is strict: an unseen row can at best equal the threshold, but a smaller id wins the tie.
            if (
                len(rows) == k
                and scores[-1]
                > self.vectors[candidates[:, -1], active_dims] @ query[active_dims]
            ):
                break
        return rows, scores


def _quantize_vectors(
    queries: np.ndarray, vectors: np.ndarray, scale: float
) -> list[np.ndarray]:
    """Quantize both matrices to ``floor(scale * x)``, using the narrowest dtype that keeps every score exact."""
    with np.errstate(over="ignore"):
        quantized = [
            np.floor(matrix * scale).clip(-_FLOAT64_MAX, _FLOAT64_MAX)
            for matrix in (queries, vectors)
        ]
        score_bound = (np.abs(quantized[0]).sum(axis=1).max() + 1) * (
            np.abs(quantized[1]).max() + 1
        )
    if score_bound < 2**52:
        return [
            matrix.astype(np.float32 if score_bound < 2**24 else np.float64)
            for matrix in quantized
        ]
    return [np.frompyfunc(int, 1, 1)(matrix) for matrix in quantized]


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    scale: float = 256,
    exclude_self: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Find each query's top ``k`` inner products, with every component quantized to ``floor(scale * x)``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id, and a
    query with fewer than ``k`` candidates returns them all. Scores are clamped to the int64 range.

    Rows with a null id are dropped, as are vectors that are null, empty or contain a null or non-finite
    component. Rows are deduplicated by id. A query is only compared with vectors of the same dimension.
    Other columns are ignored. The result is empty if either input is empty.
    """

    def search_shard(
        block: pa.Table, shard: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        query_vectors, vectors = _quantize_vectors(
            to_vector_matrix(block), to_vector_matrix(shard), scale
        )
        index = SortedLists(vectors)
        ids = shard["id"].to_numpy()
        for query_id, query in zip(block["id"].to_numpy(), query_vectors):
            rows, scores = index.top(query, k, (ids == query_id) & exclude_self)
            yield rows, scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)

    tables = (
        VectorTable.store(select_valid_vectors(df, id_column, vector_column))
        for df in (queries, corpus)
    )
    return search_in_blocks(*tables, search_shard, "score long", k, block_components)
