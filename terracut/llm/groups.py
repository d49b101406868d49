"""Connected components by graph contraction, using only joins and aggregations.

Each iteration relabels every node with the highest-ranked of itself and its neighbours, until no
edges remain. Nodes are ranked by degree, which contracts a star in one step. Every third iteration
ranks them by hash instead, which shrinks any graph by a constant factor.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from terracut.operators.joins import with_join_hint, estimate_row_bytes
from terracut.sources.scratch import materialize, store_with_metrics


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Like ``prepare_lookup_table``, but writes the table out so its size estimate doesn't grow across iterations."""
    materialized_df, metrics = store_with_metrics(
        materialize, df, size=F.sum(estimate_row_bytes(df))
    )
    return with_join_hint(materialized_df, metrics["size"])


def map_to_groups(df: DataFrame, key_column: str, groups: DataFrame) -> DataFrame:
    """Replace each ``key_column`` value that matches a ``node`` in ``groups`` with its ``group``."""
    lookup = groups.select(
        col("node").alias(key_column), col("group").alias("_new_name")
    )
    return (
        df.join(lookup, key_column, "left")
        .withColumn(key_column, coalesce("_new_name", key_column))
        .select(*df.columns)
    )


def connected_groups(links: DataFrame) -> DataFrame:
    """Map each ``node`` with an edge to another node to ``group``, the representative of its connected component."""
    links = links.toDF("a", "b").filter("a != b")
    label_history = []
    for iteration in count():
        links, metrics = store_with_metrics(materialize, links, links=F.count("*"))
        if not metrics["links"]:
            break
        adjacency = links.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        if iteration % 3 == 2:
            ranked = adjacency.withColumn("rank", xxhash64("other", lit(iteration)))
        else:
            ranked = adjacency.join(
                materialize_lookup(
                    adjacency.groupBy("other").agg(F.count("*").alias("rank"))
                ),
                "other",
            )
        labels = materialize_lookup(
            ranked.groupBy("node").agg(
                F.max(struct("rank", "other"))["other"].alias("group")
            )
        )
        label_history.append(labels)
        links = (
            map_to_groups(map_to_groups(links, "a", labels), "b", labels)
            .filter("a != b")
            .distinct()
        )

    components = label_history.pop() if label_history else links.toDF("node", "group")
    for labels in reversed(label_history):
        components = map_to_groups(labels, "group", components)
    return materialize_lookup(components) if label_history else components
