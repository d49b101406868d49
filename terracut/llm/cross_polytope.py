"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Each hash applies a pseudo-random rotation to a unit vector (three rounds of sign flips and a fast
Hadamard transform) and returns the nearest signed axis (Andoni, Indyk, Laarhoven, Razenshteyn and
Schmidt, "Practical and Optimal LSH for Angular Distance", 2015). A bucket key combines several hashes.
A query probes its own bucket in each table plus all buckets that meet a score threshold, and the
candidates are reranked by exact cosine similarity. The threshold is calibrated against brute-force search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from terracut.llm.arrays import (
    encode_binary_column,
    concat_ranges,
    decode_binary_column,
)
from terracut.llm.vectors import (
    BLOCK_COMPONENTS,
    VectorTable,
    best,
    to_vector_matrix,
    search_in_blocks,
    select_valid_vectors,
)

# Number of rotated components processed per batch, small enough to fit in the CPU cache.
_COMPONENT_BATCH_SIZE = 256 * 1024
# Tolerance for rounding error when summing float32 affinities.
_ROUNDING_TOLERANCE = 1e-5


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    source = np.ascontiguousarray(values * len(values) ** -0.5)
    target = np.empty_like(source)
    for level in range(len(values).bit_length() - 1):
        halves = source.reshape(2**level, 2, -1)
        result = target.reshape(2**level, 2, -1)
        np.add(halves[:, 0], halves[:, 1], out=result[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=result[:, 1])
        source, target = target, source
    return source


def _normalize_vectors(rows: pa.Table) -> np.ndarray:
    vectors = to_vector_matrix(rows)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors


@dataclass(frozen=True)
class CrossPolytopes:
    """An LSH family of ``tables`` hash tables, each keyed by the nearest axes of ``hashes`` rotations.

    Only the first ``axes`` rotated coordinates are used, which caps the bucket count regardless of dimension.
    """

    tables: int = 32
    hashes: int = 2
    axes: int = 64
    seed: int = 0

    def affinities(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of cosine similarities to each signed axis, indexed by (vector, table, rotation, axis)."""
        dimension = unit_vectors.shape[1]
        padded_dim = 1 << max(dimension - 1, 7).bit_length()
        sign_flips = np.random.RandomState(self.seed).choice(
            np.float32([-1, 1]), (3, padded_dim, 1, self.tables, self.hashes)
        )
        batch_size = max(_COMPONENT_BATCH_SIZE // sign_flips[0].size, 1)
        for start in range(0, len(unit_vectors), batch_size):
            rotated = np.pad(
                unit_vectors[start : start + batch_size].T.astype(np.float32),
                ((0, padded_dim - dimension), (0, 0)),
            )
            rotated = rotated[:, :, None, None]
            for signs in sign_flips:
                rotated = hadamard_transform(rotated * signs)
            rotated = np.ascontiguousarray(np.moveaxis(rotated[: self.axes], 0, -1))
            yield np.concatenate([rotated, -rotated], axis=-1)

    def _key_shape(self, num_axes: int) -> tuple[int, ...]:
        return self.tables, *[num_axes] * self.hashes

    def keys(self, affinities: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table. Keys never collide across tables."""
        nearest_axes = np.moveaxis(affinities.argmax(axis=-1), -1, 0)
        return np.ravel_multi_index(
            (np.arange(self.tables), *nearest_axes),
            self._key_shape(affinities.shape[-1]),
        )

    def nearness(self, affinity: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Score each bucket for one query by summing the query's cosine similarities to the bucket's axes."""
        table_ids, *axes = np.unravel_index(keys, self._key_shape(affinity.shape[-1]))
        return sum(
            affinity[table_ids, rotation, axis] for rotation, axis in enumerate(axes)
        )

    def probes(self, affinity: np.ndarray, least_nearness: float) -> np.ndarray:
        """Return the keys to probe for one query: its own buckets plus all that score at least ``least_nearness``."""
        max_affinity = affinity.max(axis=-1)
        table_ids = keys = np.arange(self.tables)
        slack = (
            np.maximum(max_affinity.sum(axis=1) - least_nearness, 0)
            + _ROUNDING_TOLERANCE
        )
        for rotation in range(self.hashes):
            remaining_slack = (slack - max_affinity[table_ids, rotation])[
                :, None
            ] + affinity[table_ids, rotation]
            prefix_ids, axis = np.nonzero(remaining_slack >= 0)
            table_ids = table_ids[prefix_ids]
            keys = keys[prefix_ids] * affinity.shape[-1] + axis
            slack = remaining_slack[prefix_ids, axis]
        return keys


class _BucketIndex:
    """Inverted index from bucket key to the rows of a shard, across all hash tables."""

    def __init__(self, keys: np.ndarray):
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._rows = (order // keys.shape[1]).astype(np.int32)
        self._count = len(keys)

    def members(self, probe_keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows in any of the probed buckets."""
        starts = np.searchsorted(self._keys, probe_keys)
        mask = np.zeros(self._count, bool)
        mask[
            self._rows[
                concat_ranges(
                    starts, np.searchsorted(self._keys, probe_keys, "right") - starts
                )
            ]
        ] = True
        return mask


def _read_bucket_keys(shard: pa.Table) -> np.ndarray:
    return decode_binary_column(shard["keys"], np.int64)[0].reshape(len(shard), -1)


def _iter_queries(
    family: CrossPolytopes, block: pa.Table
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    unit_vectors = _normalize_vectors(block)
    return zip(
        block["id"].to_numpy(),
        unit_vectors,
        (affinity for batch in family.affinities(unit_vectors) for affinity in batch),
    )


def _rerank(
    unit_vectors: np.ndarray, is_candidate: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    # Unlike a BLAS product, einsum rounds identical rows the same way, so their scores tie exactly.
    rows = np.flatnonzero(is_candidate)
    return best(rows, np.einsum("ij,j->i", unit_vectors[rows], query), k)


class CrossPolytopeIndex:
    """LSH index of all valid corpus rows and their bucket in each table, stored in the shared directory.

    Rows with a null id, and vectors that are null, empty, zero or contain a null or non-finite component,
    are dropped from both the corpus and the queries. Rows are deduplicated by id. A query is only compared
    with vectors of the same dimension. Other columns are ignored. If either input is empty, so is the result.
    """

    def __init__(
        self,
        corpus: DataFrame,
        family: CrossPolytopes = CrossPolytopes(),
        skip_own_id: bool = True,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        block_components: int = BLOCK_COMPONENTS,
    ):
        self._family = family
        self._skip_own_id = skip_own_id
        self._block_components = block_components
        self._columns = id_column, vector_column

        def add_bucket_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for dimension in batch["dimension"].unique():
                    rows = batch.filter(pc.equal(batch["dimension"], dimension))
                    keys = np.concatenate(
                        list(
                            map(
                                family.keys,
                                family.affinities(_normalize_vectors(pa.table(rows))),
                            )
                        )
                    )
                    yield rows.append_column(
                        "keys", encode_binary_column(keys, np.ones(len(rows), np.int64))
                    )

        vectors = self._directions(corpus)
        schema = vectors.withColumn("keys", lit(None).cast("binary")).schema
        self._corpus = VectorTable.store(vectors.mapInArrow(add_bucket_keys, schema))

    def _directions(self, df: DataFrame) -> DataFrame:
        return select_valid_vectors(df, *self._columns).filter(
            "exists(vector, x -> x != 0)"
        )

    def calibrate(
        self,
        queries: DataFrame,
        k: int = 5,
        recall: float = 0.97,
        sample_size: int = 200,
    ) -> float:
        """Estimate the bucket score threshold (``least_nearness``) that achieves the target ``recall``.

        Ground truth comes from a brute-force search for at most ``sample_size`` queries, sampled by id hash.
        """
        family = self._family
        skip_own_id = self._skip_own_id

        def exact_search(
            block: pa.Table, shard: pa.Table
        ) -> Iterator[tuple[np.ndarray, ...]]:
            ids = shard["id"].to_numpy()
            unit_vectors = _normalize_vectors(shard)
            keys = _read_bucket_keys(shard)
            for query_id, query, affinity in _iter_queries(family, block):
                eligible_rows = np.flatnonzero(~((ids == query_id) & skip_own_id))
                rows, scores = best(
                    eligible_rows, (unit_vectors @ query)[eligible_rows], k
                )
                yield rows, scores, family.nearness(affinity, keys[rows]).max(axis=1)

        sample = VectorTable.store(
            self._directions(queries).orderBy(xxhash64("id")).limit(sample_size)
        )
        score_schema = "score double, nearness float"
        ground_truth = search_in_blocks(
            sample, self._corpus, exact_search, score_schema, k, self._block_components
        )
        bucket_scores = [row.nearness for row in ground_truth.collect()]
        return (
            float(np.quantile(bucket_scores, 1 - recall, method="lower"))
            if bucket_scores
            else 0.0
        )

    def search(
        self, queries: DataFrame, k: int = 5, least_nearness: float | None = None
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score``.

        Ties are broken by the smaller id. If ``least_nearness`` is omitted, it is calibrated on the queries.
        A query with fewer than ``k`` candidates is backfilled from the next nearest buckets.
        """
        family = self._family
        skip_own_id = self._skip_own_id
        if least_nearness is None:
            least_nearness = self.calibrate(queries, k)

        def probe(block: pa.Table, shard: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
            ids = shard["id"].to_numpy()
            unit_vectors = _normalize_vectors(shard)
            keys = _read_bucket_keys(shard)
            bucket_index = _BucketIndex(keys)
            for query_id, query, affinity in _iter_queries(family, block):
                is_eligible = ~((ids == query_id) & skip_own_id)
                is_candidate = (
                    bucket_index.members(family.probes(affinity, least_nearness))
                    & is_eligible
                )
                if np.count_nonzero(is_candidate) < k:
                    rows = np.flatnonzero(is_eligible)
                    is_candidate[
                        best(
                            rows, family.nearness(affinity, keys[rows]).max(axis=1), k
                        )[0]
                    ] = True
                yield _rerank(unit_vectors, is_candidate, query, k)

        query_table = VectorTable.store(self._directions(queries))
        return search_in_blocks(
            query_table, self._corpus, probe, "score double", k, self._block_components
        )
