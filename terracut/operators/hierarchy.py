"""Transitive closure of parent-child hierarchies of arbitrary depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terracut.sources.scratch import materialize, store_with_metrics


def find_ancestors(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return every (``node``, ``ancestor``) pair with its minimum ``depth``, including self-pairs at depth 0.

    Traversal stops at a null or unknown parent, or at a cycle. Each iteration extends every
    unfinished path with the known paths from its last node (path doubling), so the number of
    iterations is logarithmic in the depth.
    """
    self_paths = nodes.selectExpr(
        f"{node_col} AS node", f"{node_col} AS ancestor", "0 AS depth"
    )
    parent_paths = nodes.selectExpr(
        f"{node_col} AS node", f"{parent_col} AS ancestor", "1 AS depth"
    )
    paths = self_paths.unionByName(
        parent_paths.filter("node != ancestor").join(self_paths, "ancestor", "semi")
    )
    frontier_depth = 1
    while True:
        frontier = paths.filter(f"depth = {frontier_depth}").selectExpr(
            "node AS start", "ancestor AS node"
        )
        extended_paths = frontier.join(paths.filter("depth > 0"), "node")
        extended_paths = extended_paths.selectExpr(
            "start AS node", "ancestor", f"depth + {frontier_depth} AS depth"
        )
        shortest_paths = (
            paths.unionByName(extended_paths)
            .groupBy("node", "ancestor")
            .agg(F.min("depth").alias("depth"))
        )
        paths, metrics = store_with_metrics(
            materialize, shortest_paths, depth=F.max("depth")
        )
        frontier_depth *= 2
        if metrics["depth"] != frontier_depth:
            return paths
