"""Find the cores of oversized families, whose members can skip pairwise comparison.

Each oversized family gets a medoid, and each of its sets is compared only with that medoid. Two sets
that each lack few of the medoid's tokens are guaranteed to meet the similarity threshold, so they
need no direct comparison. A core becomes a separate family with a negative ID, and only sets outside
the core are still compared with its members. A dense cluster of any size therefore takes linear work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from terracut.functions.runs import run_offsets
from terracut.llm.arrays import decode_binary_column
from terracut.llm.jaccard.lots import (
    find_oversized_families,
    group_into_chunks,
    find_medoid,
)
from terracut.llm.jaccard.sets import tokens_to_family_ids
from terracut.operators.joins import prepare_lookup_table
from terracut.sources.scratch import materialize


def _select_medoids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, members in enumerate(batch["members"]):
            tokens, lengths = decode_binary_column(
                members.values.field("tokens"), np.uint64
            )
            medoid = members.values.slice(find_medoid(tokens, lengths), 1)
            family_ids = tokens_to_family_ids(
                decode_binary_column(medoid.field("tokens"), np.uint64)[0]
            )
            family_row = batch.slice(row_idx, 1).select(["family", "lots"])
            yield family_row.append_column("centre", medoid).append_column(
                "claims", pa.array([family_ids])
            )


def _count_common_tokens(first: pa.Array, second: pa.Array) -> pa.Array:
    decoded = (decode_binary_column(side, np.uint64) for side in (first, second))
    pairs = zip(
        *(np.split(tokens, run_offsets(lengths)[1:-1]) for tokens, lengths in decoded)
    )
    return pa.array(
        [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs], pa.int64()
    )


def find_cores(
    sets: DataFrame, percent: int, chunk_size: int, all_linked: bool
) -> DataFrame:
    """Return ``set_id``, ``copies`` and ``core`` for each set that belongs to a core.

    With ``all_linked``, every pair of core members meets the similarity threshold. Otherwise members
    only need to link to the medoid, which preserves connectivity and leaves fewer sets outside the core.
    """
    samples = group_into_chunks(
        sets.join(find_oversized_families(sets, chunk_size), "family")
    ).filter("number = 0")
    member_type = samples.schema["members"].dataType.elementType.simpleString()
    medoids = materialize(
        samples.mapInArrow(
            _select_medoids,
            f"family long, lots long, centre {member_type}, claims array<long>",
        )
    )
    # A near duplicate that lacks the token behind its cluster's family ID gets its ID from another medoid token.
    family_to_core = medoids.selectExpr(
        "explode(claims) AS family", "struct(lots, family) AS claimant"
    )
    family_to_core = family_to_core.groupBy("family").agg(
        expr("~max(claimant).family AS core")
    )
    medoids = medoids.selectExpr("~family AS core", "centre")

    candidates = sets.join(prepare_lookup_table(family_to_core), "family").join(
        prepare_lookup_table(medoids), "core"
    )
    candidates = candidates.withColumn(
        "common", arrow_udf(_count_common_tokens, "long")("tokens", "centre.tokens")
    )
    # The overlap of two sets is at least the sum of their overlaps with the medoid, minus the medoid's token count.
    meets_pairwise_bound = f"(2 * common - length(centre.tokens) div 8) * {100 + percent} >= 2 * size * {percent}"
    links_to_medoid = f"common * {100 + percent} >= (size + centre.size) * {percent}"
    return materialize(
        candidates.filter(
            meets_pairwise_bound if all_linked else links_to_medoid
        ).select("set_id", "copies", "core")
    )


def count_core_links(cores: DataFrame) -> DataFrame:
    """Return each ``set_id`` with its link count within its core (``links``) and the core's minimum ID (``reaches``)."""
    totals = cores.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("set_id").alias("reaches")
    )
    return cores.join(prepare_lookup_table(totals), "core").selectExpr(
        "set_id", "total - copies AS links", "reaches"
    )
