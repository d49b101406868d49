"""Pack and compare chunks of highly similar sets, delta-encoded against a pivot set.

Each family is hash-partitioned into chunks of bounded size ("lots" in column names). A chunk stores its
medoid in full as the pivot, and the other sets as added or removed tokens. Comparing two chunks takes
one intersection of their pivots; all other overlaps are derived from the deltas. Tasks emit links as
counts and a spanning forest, so each comparison outputs a row per set rather than per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, collect_list, count, expr, greatest, struct
from pyspark.sql.pandas.types import from_arrow_schema

from terracut.functions.runs import run_indices
from terracut.llm.arrays import decode_binary_column
from terracut.llm.jaccard.index import PREFIX_COLUMNS, build_prefix_entries
from terracut.operators.joins import prepare_lookup_table

CHUNK_BYTES = 4 * 1024 * 1024

_ROW_BATCH_SIZE = 128
_TOKEN_BATCH_SIZE = 2048


def _isin_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (
        sorted_values[
            np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
        ]
        == values
    )


def find_medoid(tokens: np.ndarray, lengths: np.ndarray) -> int:
    """Return the index of the set with the smallest total symmetric difference from the others."""
    _, token_idx, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    return int(
        np.bincount(
            run_indices(lengths), 2 * token_counts[token_idx] - len(lengths)
        ).argmax()
    )


@dataclass(frozen=True)
class SetChunk:
    """Delta-encoded sets from one family. Member ``changed_by[i]`` differs from the pivot by token ``changes[i]``."""

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    pivot: np.ndarray
    changes: np.ndarray
    changed_by: np.ndarray

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        copies: np.ndarray,
        sizes: np.ndarray,
        tokens: np.ndarray,
        lengths: np.ndarray,
    ) -> SetChunk:
        member_idx = run_indices(lengths)
        tokens = tokens.view(np.int64)
        pivot = np.sort(tokens[member_idx == find_medoid(tokens, lengths)])
        in_pivot = _isin_sorted(pivot, tokens)
        is_missing = np.ones((len(ids), len(pivot)), bool)
        is_missing[member_idx[in_pivot], np.searchsorted(pivot, tokens[in_pivot])] = (
            False
        )
        missing_rows, missing_cols = np.nonzero(is_missing)
        changes = np.concatenate([tokens[~in_pivot], pivot[missing_cols]])
        order = np.argsort(changes)
        return cls(
            ids,
            copies,
            sizes,
            pivot,
            changes[order],
            np.concatenate([member_idx[~in_pivot], missing_rows])[order],
        )

    @classmethod
    def load(cls, serialized: dict[str, bytes]) -> SetChunk:
        return cls(
            **{
                name: np.frombuffer(value, np.int64)
                for name, value in serialized.items()
            }
        )

    def stored(self) -> dict[str, bytes]:
        return {
            field.name: getattr(self, field.name).tobytes() for field in fields(self)
        }

    @cached_property
    def signs(self) -> np.ndarray:
        """The sign of each change: 1 for an added token, -1 for a removed token."""
        return np.where(_isin_sorted(self.pivot, self.changes), -1, 1)

    def _gains(self, tokens: np.ndarray) -> np.ndarray:
        """Return each member's overlap with ``tokens`` minus the pivot's overlap with them."""
        return np.bincount(
            self.changed_by,
            self.signs * _isin_sorted(tokens, self.changes),
            len(self.ids),
        )

    def _changes_to(self, tokens: np.ndarray) -> np.ndarray:
        """Return a member-by-token matrix of change signs for ``tokens``."""
        candidate_idx = np.arange(
            np.searchsorted(self.changes, tokens[0]),
            np.searchsorted(self.changes, tokens[-1], "right"),
        )
        match_idx = candidate_idx[_isin_sorted(tokens, self.changes[candidate_idx])]
        matrix = np.zeros((len(self.ids), len(tokens)), np.float32)
        matrix[
            self.changed_by[match_idx], np.searchsorted(tokens, self.changes[match_idx])
        ] = self.signs[match_idx]
        return matrix

    def overlaps(self, other: SetChunk) -> np.ndarray:
        """Return the exact intersection size of each member with each member of ``other``."""
        pivot_overlaps = _isin_sorted(other.pivot, self.pivot).sum() + other._gains(
            self.pivot
        )
        overlap_matrix = np.add.outer(
            self._gains(other.pivot), pivot_overlaps, dtype=np.float64
        )
        # Each side's deltas have only been compared with the other's pivot. Correct for tokens changed on both sides.
        shared_changes = np.intersect1d(self.changes, other.changes)
        for start in range(0, len(shared_changes), _TOKEN_BATCH_SIZE):
            tokens = shared_changes[start : start + _TOKEN_BATCH_SIZE]
            overlap_matrix += self._changes_to(tokens) @ other._changes_to(tokens).T
        return overlap_matrix.astype(np.int64)


_CHUNK_TYPE = pa.struct({field.name: pa.binary() for field in fields(SetChunk)})
_PACKED_CHUNK_SCHEMA = pa.schema(
    dict.fromkeys(("family", "number", "weight"), pa.int64())
    | {"lot": _CHUNK_TYPE}
    | PREFIX_COLUMNS
)


def find_oversized_families(sets: DataFrame, chunk_size: int) -> DataFrame:
    """Return each ``family`` that needs more than one chunk, with its chunk count in ``lots``."""
    num_chunks = ceil(
        greatest(count("*") / chunk_size, F.sum("size") * 8 / CHUNK_BYTES)
    )
    return prepare_lookup_table(
        sets.groupBy("family").agg(num_chunks.alias("lots")).where("lots > 1")
    )


def group_into_chunks(sets: DataFrame) -> DataFrame:
    """Collect ``members`` by ``family`` and chunk ``number``. ``lots`` is the family's chunk count; null means one."""
    grouped = sets.groupBy(
        "family", "lots", expr("pmod(xxhash64(set_id), coalesce(lots, 1)) AS number")
    )
    return grouped.agg(
        collect_list(struct("set_id", "copies", "size", "tokens")).alias("members")
    )


def pack_chunks(sets: DataFrame, percent: int, chunk_size: int) -> DataFrame:
    """Partition each ``family`` into numbered chunks.

    Each row holds the serialized chunk (``lot``), its size in bytes (``weight``) and its prefix index entries.
    """

    def build_chunk_row(
        family: pa.Scalar, chunk_number: pa.Scalar, members: pa.ListScalar
    ) -> dict:
        ids, copies, sizes = (
            members.values.field(name).to_numpy()
            for name in ("set_id", "copies", "size")
        )
        tokens, lengths = decode_binary_column(
            members.values.field("tokens"), np.uint64
        )
        serialized = SetChunk.of(ids, copies, sizes, tokens, lengths).stored()
        row = {
            "family": family,
            "number": chunk_number,
            "lot": serialized,
            "weight": sum(map(len, serialized.values())),
        }
        return row | build_prefix_entries(tokens, lengths, sizes, percent)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batched(
                map(
                    build_chunk_row, batch["family"], batch["number"], batch["members"]
                ),
                _ROW_BATCH_SIZE,
            ):
                yield pa.RecordBatch.from_pylist(list(rows), _PACKED_CHUNK_SCHEMA)

    chunks = group_into_chunks(
        sets.join(find_oversized_families(sets, chunk_size), "family", "left")
    )
    return chunks.mapInArrow(pack_batches, from_arrow_schema(_PACKED_CHUNK_SCHEMA))


def _find_min_reachable_ids(
    adjacency: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum ID reachable from each row and each column of a bipartite adjacency matrix."""
    rows, columns = np.nonzero(adjacency)
    row_ids = row_ids.copy()
    column_ids = column_ids.copy()
    while (row_ids[rows] != column_ids[columns]).any():
        np.minimum.at(row_ids, rows, column_ids[columns])
        np.minimum.at(column_ids, columns, row_ids[rows])
    return row_ids, column_ids


def _find_chunk_links(left: SetChunk, right: SetChunk, percent: int) -> np.ndarray:
    """Return the ID, linked document count and minimum reachable ID of each set with links in this chunk pair."""
    adjacency = left.overlaps(right) * (100 + percent) >= percent * np.add.outer(
        left.sizes, right.sizes
    )
    if left is right:
        # A set's overlap with itself is undercounted because its unique shingles were dropped.
        np.fill_diagonal(adjacency, True)
    left_components, right_components = _find_min_reachable_ids(
        adjacency, left.ids, right.ids
    )
    if left is right:
        links = np.stack(
            [left.ids, adjacency @ left.copies - left.copies, left_components]
        )
    else:
        sides = [left.ids, adjacency @ right.copies, left_components], [
            right.ids,
            left.copies @ adjacency,
            right_components,
        ]
        links = np.concatenate(sides, axis=1)
    return links[:, links[1] > 0]


def compare_lots(chunks: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Compare chunks across each candidate family pair and within each non-core family.

    Returns a row per comparison and linked ``set_id``, with its link count (``links``) and the ID of
    a connected set (``reaches``).
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                links = []
                for pair in batch.slice(start, _ROW_BATCH_SIZE).to_pylist():
                    smaller = SetChunk.load(pair["light"])
                    links.append(
                        _find_chunk_links(
                            smaller,
                            SetChunk.load(pair["heavy"]) if pair["heavy"] else smaller,
                            percent,
                        )
                    )
                yield pa.record_batch(
                    list(np.concatenate(links, axis=1)), ["set_id", "links", "reaches"]
                )

    def select_chunk_keys(side: str) -> DataFrame:
        return chunks.selectExpr(
            f"family AS {side}", f"struct(weight, family, number) AS {side}_lot"
        )

    def select_chunk_data(side: str) -> DataFrame:
        return chunks.selectExpr(
            f"struct(weight, family, number) AS {side}_lot", f"lot AS {side}"
        )

    non_core_chunks = chunks.where("family >= 0")
    family_self_pairs = (
        non_core_chunks.where("number > 0")
        .selectExpr("family AS first", "family AS second")
        .distinct()
    )
    pairs = (
        candidates.union(family_self_pairs)
        .join(select_chunk_keys("first"), "first")
        .join(select_chunk_keys("second"), "second")
        .where("first != second OR first_lot < second_lot")
        .selectExpr(
            "least(first_lot, second_lot) AS light_lot",
            "greatest(first_lot, second_lot) AS heavy_lot",
        )
    )
    # Join the smaller chunk first so that the larger one is not shuffled once per pair.
    cross_chunk_pairs = (
        select_chunk_data("light")
        .join(prepare_lookup_table(pairs), "light_lot")
        .join(select_chunk_data("heavy"), "heavy_lot")
    )
    chunk_self_pairs = non_core_chunks.selectExpr("lot AS light", "NULL AS heavy")
    return (
        cross_chunk_pairs.select("light", "heavy")
        .union(chunk_self_pairs)
        .mapInArrow(compare_batches, "set_id long, links long, reaches long")
    )
