"""Connected components by iterative graph contraction, for components of any diameter or size.

Each phase relabels every node with the minimum-hash node among itself and its neighbours, which
shrinks the graph by a constant factor regardless of its topology (Łącki, Mirrokni and
Włodarczyk, "Connected Components at Scale via Local Contractions", 2018). Between phases, each task
contracts its edges into star graphs, which removes redundant edges before the shuffle and shortens
paths. Once the measured edge count is small enough, a single task resolves the remaining graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from terracut.operators.joins import prepare_lookup_table
from terracut.sources.scratch import materialize, store_with_metrics

# Maximum number of edges a task holds in memory at once.
MAX_LINKS_IN_TASK = 250_000


def _compute_star_links(edges: pa.Table) -> pa.RecordBatch:
    """Link every node to the minimum node of its component, considering only the given edges."""
    endpoints = pa.concat_arrays([*edges["a"].chunks, *edges["b"].chunks])
    nodes = endpoints.unique().sort()
    a, b = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    root = np.arange(len(nodes))
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while ((next_root := root[root]) != root).any():
            root = next_root
        a, b = root[a], root[b]
    star_edges = pa.record_batch([nodes, nodes.take(root)], ["a", "b"])
    return star_edges.filter(root != np.arange(len(nodes)))


def _contract_to_stars(edges: DataFrame, max_buffered_edges: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_buffered_edges:
                yield _compute_star_links(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _compute_star_links(pa.Table.from_batches(buffer))

    return edges.filter("a != b").mapInArrow(
        contract_partition, edges.schema.toNullable()
    )


def _map_to_components(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each value in a column with its ``component`` in ``labels``, keeping unmatched values."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_name"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_name", column))
        .drop("_name")
    )


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_LINKS_IN_TASK
) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, the minimum node reachable from it.

    ``edges`` must have two numeric or string columns. Edge direction and duplicates are ignored.
    """
    edges, phase_mappings = edges.toDF("a", "b"), []
    for phase in count():
        edges, metrics = store_with_metrics(
            materialize,
            _contract_to_stars(edges, max_edges_per_task),
            links=F.count("*"),
        )
        if metrics["links"] <= max_edges_per_task:
            break
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        min_hash_node = expr(
            f"min(struct(xxhash64(other, {phase}), other)).other AS component"
        )
        mapping = materialize(neighbours.groupBy("node").agg(min_hash_node))
        phase_mappings.append(mapping)
        edges = _map_to_components(
            _map_to_components(edges, "a", mapping), "b", mapping
        )
        edges = (
            edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
            .filter("a != b")
            .distinct()
        )

    star_edges = _contract_to_stars(edges.coalesce(1), max_edges_per_task)
    labels = star_edges.selectExpr(
        "explode(array(a, b)) AS node", "b AS component"
    ).distinct()
    if not phase_mappings:
        return labels
    for mapping in reversed(phase_mappings):
        labels = materialize(_map_to_components(mapping, "component", labels))
    min_node_lookup = prepare_lookup_table(
        labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    return _map_to_components(labels, "component", min_node_lookup).select(
        "node", "component"
    )


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node. An isolated node is its own component."""
    return _map_to_components(
        df.withColumn("component", col(node_col)),
        "component",
        connected_components(edges),
    )
