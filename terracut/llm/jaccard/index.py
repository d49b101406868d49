"""Generate candidate pairs from an inverted prefix index, using positional filtering to skip entries.

Two linked sets share a prefix token. The position of their first shared token in one set bounds their
overlap, and therefore the size of the other set. This maximum partner size is the entry's *reach*.
Each token's posting list is split into blocks by set size, each sorted by position. A probe scans only
the blocks within its reach, and stops in each at the first entry whose reach is below the probe's size.

One entry represents a whole family, using its members' minimum size and maximum reach, so groups of
near duplicates do not lengthen the posting lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    expr,
    greatest,
    least,
    struct,
)

from terracut.functions.runs import run_offsets, run_indices
from terracut.llm.arrays import concat_ranges, run_start_mask
from terracut.llm.jaccard.sets import min_required_overlap
from terracut.operators.joins import prepare_lookup_table

PREFIX_COLUMNS = dict.fromkeys(("tokens", "sizes", "reaches"), pa.list_(pa.int64()))

_PROBE_BATCH_SIZE = 512
_UINT32_MAX = 2**32 - 1


def build_prefix_entries(
    tokens: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, percent: int
) -> dict[str, np.ndarray]:
    """Build prefix index entries from the shared tokens of sets in one family."""
    prefix_lengths = np.maximum(lengths - min_required_overlap(sizes, percent) + 1, 0)
    member_idx = run_indices(prefix_lengths)
    positions = concat_ranges(0, prefix_lengths)
    unique_tokens, entry_idx = np.unique(
        tokens[run_offsets(lengths)[member_idx] + positions], return_inverse=True
    )
    min_sizes = np.full(len(unique_tokens), _UINT32_MAX)
    max_partner_sizes = np.zeros(len(unique_tokens), np.int64)
    np.minimum.at(min_sizes, entry_idx, sizes[member_idx])
    np.maximum.at(
        max_partner_sizes,
        entry_idx,
        (lengths[member_idx] - positions) * (100 + percent) // percent
        - sizes[member_idx],
    )
    return {
        "tokens": unique_tokens.view(np.int64),
        "sizes": min_sizes,
        "reaches": np.minimum(max_partner_sizes, _UINT32_MAX),
    }


def probe_posting_lists(
    list_ids: np.ndarray,
    families: np.ndarray,
    sizes: np.ndarray,
    max_partner_sizes: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield pairs of families that share a posting list and satisfy each other's size bound."""
    order = np.lexsort((-max_partner_sizes, sizes, list_ids))
    list_ids = list_ids[order] << 32
    families = families[order]
    sizes = sizes[order]
    max_partner_sizes = max_partner_sizes[order]
    is_block_start = run_start_mask(list_ids | sizes)
    block_idx = np.cumsum(is_block_start) - 1
    block_starts = np.flatnonzero(is_block_start)
    position_keys = block_idx << 32 | _UINT32_MAX - max_partner_sizes
    # Each entry probes its own block and those of larger sets. Smaller sets find it through their own probes.
    eligible_block_counts = (
        np.searchsorted(
            (list_ids | sizes)[block_starts], list_ids | max_partner_sizes, "right"
        )
        - block_idx
    )

    for start in range(0, len(order), _PROBE_BATCH_SIZE):
        probe_slice = slice(start, start + _PROBE_BATCH_SIZE)
        block_counts = np.maximum(eligible_block_counts[probe_slice], 0)
        probe_idx = start + run_indices(block_counts)
        probed_blocks = concat_ranges(block_idx[probe_slice], block_counts)
        scan_ends = np.searchsorted(
            position_keys, probed_blocks << 32 | _UINT32_MAX - sizes[probe_idx], "right"
        )
        match_counts = scan_ends - block_starts[probed_blocks]
        left = families[np.repeat(probe_idx, match_counts)]
        right = families[concat_ranges(block_starts[probed_blocks], match_counts)]
        pairs = pa.table(
            {"first": np.minimum(left, right), "second": np.maximum(left, right)}
        ).filter(left != right)
        yield from pairs.group_by(["first", "second"], use_threads=False).aggregate(
            []
        ).to_batches()


def _probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        posting_lists = batch["entries"]
        fields = (field.to_numpy() for field in posting_lists.flatten().flatten())
        yield from probe_posting_lists(
            run_indices(posting_lists.value_lengths().to_numpy()), *fields
        )


def find_candidate_family_pairs(prefixes: DataFrame, segment_size: int) -> DataFrame:
    """Return the pairs of distinct families (``first``, ``second``) whose sets may be linked.

    Posting lists with more than ``segment_size`` entries are hash-partitioned into segments, and each
    pair of segments is probed as a separate group.
    """
    entries = prefixes.selectExpr(
        "family", "inline(arrays_zip(tokens, sizes, reaches)) AS (token, size, reach)"
    )
    token_stats = entries.groupBy("token").agg(
        expr("min(family) < max(family) AS is_shared"),
        ceil(count("*") / segment_size).alias("segments"),
    )
    shared_entries = (
        entries.join(
            prepare_lookup_table(token_stats.filter("is_shared").drop("is_shared")),
            "token",
        )
        .groupBy("token", "family", "segments")
        .agg(
            struct(
                "family", F.min("size").alias("size"), F.max("reach").alias("reach")
            ).alias("entry")
        )
    )
    replicated_entries = shared_entries.selectExpr(
        "token",
        "entry",
        "pmod(xxhash64(family), segments) AS own",
        "explode(sequence(0, segments - 1)) AS other",
    )
    segment_pairs = replicated_entries.groupBy(
        "token", least("own", "other"), greatest("own", "other")
    )
    posting_lists = segment_pairs.agg(collect_list("entry").alias("entries")).select(
        "entries"
    )
    return posting_lists.mapInArrow(
        _probe_batches, "first long, second long"
    ).distinct()
