"""Polygon union by edge-based overlay.

Each edge is split wherever it intersects a polygon ring. Running sums along the edge count the polygons
covering each side of each segment, and segments covered on exactly one side form the union's boundary.
Interiors follow the even-odd rule, so taking the union of a single invalid polygon repairs it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lead, size, struct

from terracut.functions.rings import edge_intersections, edges_to_polygon_wkb
from terracut.sources.scratch import checkpoint, store_with_metrics

EDGES_PER_TASK = 100_000


def union_polygons(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the union of each group of polygons as a valid ``geometry``, omitting groups with zero area.

    ``pairs`` must contain the grouping keys and, for each polygon ``a`` (a struct of ``id`` and
    ``edges``), one row per intersecting polygon ``b`` in the same group, including ``a`` itself.
    """
    # Exact intersection is CPU-heavy on little data, so repartition or Spark would use too few tasks.
    pairs, metrics = store_with_metrics(
        checkpoint, pairs.select(*keys, "a", "b"), edges=F.sum(size("a.edges"))
    )
    parallelism = pairs.sparkSession.sparkContext.defaultParallelism
    repartitioned = pairs.repartition(
        max(math.ceil((metrics["edges"] or 0) / EDGES_PER_TASK), parallelism),
        "a.id",
        "b.id",
    )
    intersections = repartitioned.select(
        *keys,
        col("a.id").alias("owner"),
        inline(edge_intersections("a.edges", "b.edges")),
    )
    edge_window = Window.partitionBy("owner", "number").orderBy("t", "x", "y")
    segments = intersections.select(
        *keys,
        struct("x", "y").alias("start"),
        lead(struct("x", "y")).over(edge_window).alias("end"),
        *(
            (F.sum(side).over(edge_window) > 0).alias(side)
            for side in ("port", "starboard")
        ),
    )
    forward_edge, reversed_edge = (
        f"struct({start}.x AS x1, {start}.y AS y1, {end}.x AS x2, {end}.y AS y2)"
        for start, end in (("start", "end"), ("end", "start"))
    )
    boundary = segments.filter("start != end AND port != starboard")
    boundary = boundary.groupBy(*keys).agg(
        expr(f"collect_set(IF(port, {forward_edge}, {reversed_edge})) AS edges")
    )
    return boundary.select(*keys, edges_to_polygon_wkb("edges").alias("geometry"))
