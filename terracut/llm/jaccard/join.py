"""Jaccard similarity join pipeline and the near-duplicate removal built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, octet_length

from terracut.llm.jaccard.cores import find_cores, count_core_links
from terracut.llm.jaccard.index import find_candidate_family_pairs
from terracut.llm.jaccard.lots import compare_lots, pack_chunks
from terracut.llm.jaccard.sets import SHARD_BYTES, build_ranked_sets
from terracut.llm.rows import column, unwrap_rows, wrap_rows
from terracut.operators.components import with_component
from terracut.operators.joins import prepare_lookup_table
from terracut.sources.scratch import materialize, store_with_metrics


def _deduplicate_texts(texts: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Deduplicate identical texts, using the minimum document ID of each text as its ``set_id``.

    Returns the ``doc_id`` to ``set_id`` mapping, the distinct texts and an upper bound on their size in bytes.
    """
    hashed_texts = texts.withColumn("digest", expr("unhex(md5(coalesce(text, '')))"))
    doc_digests = hashed_texts.groupBy("doc_id").agg(
        F.min("digest").alias("digest"),
        F.max(octet_length("text")).alias("bytes"),
        count("*").alias("rows"),
    )
    doc_digests, metrics = store_with_metrics(
        materialize,
        doc_digests,
        bytes=F.sum("bytes"),
        repeated=count_if(col("rows") > 1),
    )
    if metrics["repeated"]:
        texts = hashed_texts.join(
            doc_digests, ["doc_id", "digest"], "semi"
        ).dropDuplicates(["doc_id"])

    digest_counts = doc_digests.groupBy("digest").agg(
        F.min("doc_id").alias("set_id"), count("*").alias("copies")
    )
    doc_to_set = doc_digests.join(
        prepare_lookup_table(digest_counts.filter("copies > 1")), "digest", "left"
    ).selectExpr("doc_id", "coalesce(set_id, doc_id) AS set_id", "copies")
    distinct_texts = texts.join(
        prepare_lookup_table(doc_to_set.filter("copies > 1")), "doc_id", "left"
    )
    distinct_texts = distinct_texts.filter("copies IS NULL OR set_id = doc_id")
    distinct_texts = distinct_texts.selectExpr(
        "doc_id AS set_id", "coalesce(copies, 1) AS copies", "text"
    )
    return doc_to_set.drop("copies"), distinct_texts, metrics["bytes"] or 0


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    count_links: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    lot_size: int = 512,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words``
    words produces one shingle containing all of them. Shingles are compared by hash; no link is missed.

    Returns one row per integer ``doc_id`` with ``n_shingles``, ``component_id`` (the minimum ID in its
    connected component) and, if ``count_links`` is set, ``n_links`` (the number of other documents it
    links to). Exact duplicates and the core of a near-duplicate cluster take linear work. Sets outside
    the core are compared with the whole cluster, in chunks distributed across executors; there are far
    fewer such sets without ``count_links``. ``lot_size`` (the target number of sets per chunk) and
    ``shard_bytes`` affect only the execution plan.

    A text that is null or has no words produces an empty set and no links. Rows with a null ID are
    ignored. Rows that share an ID are treated as one document; if their texts differ, the one with the
    smallest MD5 digest is used. Other columns are ignored. Empty input produces empty output.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "percent must be from 1 to 100, and a shingle needs at least one word"
        )
    texts = documents.select(
        column(id_column).cast("long").alias("doc_id"),
        column(text_column).cast("string").alias("text"),
    )
    doc_to_set, distinct_texts, text_bytes = _deduplicate_texts(
        texts.filter("doc_id IS NOT NULL")
    )
    sets = materialize(
        build_ranked_sets(
            distinct_texts, text_bytes, shingle_words, percent, shard_bytes
        )
    )
    candidate_sets = sets.filter("family IS NOT NULL")
    cores = find_cores(candidate_sets, percent, lot_size, all_linked=count_links)
    sets_with_cores = candidate_sets.join(
        prepare_lookup_table(cores.drop("copies")), "set_id", "left"
    )
    chunks = materialize(
        pack_chunks(
            sets_with_cores.withColumn("family", coalesce("core", "family")),
            percent,
            lot_size,
        )
    )
    links = materialize(
        compare_lots(
            chunks, find_candidate_family_pairs(chunks, lot_size), percent
        ).union(count_core_links(cores))
    )

    sets_with_counts = sets.join(
        links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
    )
    set_results = with_component(
        sets_with_counts, "set_id", links.select("set_id", "reaches")
    )
    set_results = set_results.selectExpr(
        "set_id", "size", "component", "coalesce(links, 0) + copies - 1 AS links"
    )
    # Empty sets have no links, even to their exact duplicates.
    return doc_to_set.join(materialize(set_results), "set_id").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "IF(size > 0, component, doc_id) AS component_id",
        *(["IF(size > 0, links, 0) AS n_links"] if count_links else []),
    )


def drop_near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Keep the rows with the minimum ID in each ``jaccard_join`` component, and all rows with a null ID."""
    components = jaccard_join(
        documents, count_links=False, id_column=id_column, **options
    )
    duplicate_ids = components.filter("doc_id != component_id").select("doc_id")
    return unwrap_rows(
        wrap_rows(documents, doc_id=column(id_column)).join(
            prepare_lookup_table(duplicate_ids), "doc_id", "anti"
        )
    )
