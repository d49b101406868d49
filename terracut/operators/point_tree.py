"""Nearest-neighbour and radius searches that stay efficient regardless of point density.

Targets are ranked along a Hilbert curve. Every 16 consecutive targets form a node with a bounding
sphere, every 16 nodes a parent node, and so on; each level is a table. A search runs one equi-join
per level and expands only the nodes that cannot be pruned. Nodes hold the same number of targets in
dense and sparse areas, so there are no skewed cells and no need to cap candidates. The small upper
levels are broadcast when their measured size allows. The large lower levels are nested in their
ancestors' rows, so a point is shuffled to them once rather than once per expanded node.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    least,
    lit,
    shiftright,
    when,
)

from terracut.functions.sphere import (
    AXES,
    MARGIN_M,
    arc_to_chord_m,
    distance_m,
    chord_distance_sql,
    with_xyz,
    xyz,
)
from terracut.functions.tiles import with_hilbert_index
from terracut.operators.joins import (
    with_join_hint,
    prepare_lookup_table,
    estimate_row_bytes,
)
from terracut.operators.ordering import top_n_per_key, number_rows
from terracut.sources.scratch import checkpoint, store_with_metrics

FANOUT_BITS = 4

# A node at this level is a page: a single row containing all its descendant nodes and targets.
PAGE_LEVEL = 3


def _distance_to_centre(sphere: str) -> str:
    return chord_distance_sql(AXES, [f"{sphere}_{axis}" for axis in AXES])


def _bounding_sphere_aggs(
    prefix: str, min_template: str = "min({})", max_template: str = "max({})"
) -> list[Column]:
    """Build aggregates for a bounding sphere's centre and radius from per-axis min/max SQL templates."""
    mins, maxs = (
        [template.format(axis) for axis in AXES]
        for template in (min_template, max_template)
    )
    centre = [
        expr(f"({low} + {high}) / 2 AS {prefix}_{axis}")
        for axis, low, high in zip(AXES, mins, maxs)
    ]
    return [*centre, expr(f"{chord_distance_sql(mins, maxs)} / 2 AS {prefix}_radius")]


def _rank_along_curve(
    targets: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, range]:
    """Return the targets with their Hilbert curve ``rank``, and the range of tree levels above them."""
    ranked, row_count = number_rows(
        with_hilbert_index(targets, "curve"), [*keys, "curve"], "rank"
    )
    return with_xyz(ranked), range(
        1, max(math.ceil((row_count - 1).bit_length() / FANOUT_BITS), 2)
    )


def _assign_nodes(ranked: DataFrame, levels: range) -> DataFrame:
    """Explode each target into one row per ``level``, with the ``node`` that contains it."""
    exploded = ranked.withColumn(
        "level", expr(f"explode(sequence({levels[0]}, {levels[-1]}))")
    )
    return exploded.withColumn("node", expr(f"shiftright(rank, {FANOUT_BITS} * level)"))


def _group_by_ancestor(
    df: DataFrame,
    index_col: str,
    fields: str,
    keys: Sequence[str] = (),
    levels: int = 1,
) -> DataFrame:
    """Group rows by the ancestor ``node`` that is ``levels`` above them, collecting ``fields`` as ``children``."""
    grouped = df.groupBy(
        *keys, shiftright(index_col, FANOUT_BITS * levels).alias("node")
    )
    return grouped.agg(expr(f"collect_list(struct({fields})) AS children"))


def _split_by_level(nodes: DataFrame, levels: range) -> list[DataFrame]:
    """Return one DataFrame of nodes per level, top down, with a ``parent`` column and a join hint."""
    node_bytes = estimate_row_bytes(nodes)
    size_aggs = {
        f"level_{n}": F.sum(when(col("level") == n, node_bytes)) for n in levels
    }
    stored, metrics = store_with_metrics(
        checkpoint,
        nodes.withColumn("parent", shiftright("node", FANOUT_BITS)),
        **size_aggs,
    )
    return [
        with_join_hint(
            stored.filter(f"level = {n}").drop("level"), metrics[f"level_{n}"]
        )
        for n in reversed(levels)
    ]


def _with_root_node(points: DataFrame, node_col: str) -> DataFrame:
    # A literal would be constant-folded out of the first join's keys, causing a nested loop join.
    return with_xyz(points).withColumn(node_col, expr("explode(array(0L))"))


def nearest(
    points: DataFrame,
    targets: DataFrame,
    k: int,
    within_m: float = math.inf,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Find each point's ``k`` nearest targets with matching string ``keys``, breaking ties by smallest id.

    Both inputs need a unique ``id``, plus ``lon`` and ``lat``. Returns the points' columns with
    ``position`` (1-based), ``target_id`` and ``distance_m``. Unmatched points are dropped.
    """
    # Among targets with identical coordinates, only the k smallest ids can ever be selected.
    eligible_targets = top_n_per_key(
        targets.select(*keys, "id", "lon", "lat"), [*keys, "lon", "lat"], ["id"], k
    )
    ranked, levels = _rank_along_curve(eligible_targets, keys)
    # A node's witnesses are ``k`` targets from its middle. Their distance is an upper bound on the search radius.
    mid_rank = f"shiftleft(2 * node + 1, {FANOUT_BITS} * level) div 2"
    nodes = (
        _assign_nodes(ranked, levels)
        .withColumn(
            "is_witness", expr(f"rank >= {mid_rank} AND rank < {mid_rank} + {k}")
        )
        .groupBy(*keys, "level", "node")
        .agg(
            *_bounding_sphere_aggs("node"),
            *_bounding_sphere_aggs(
                "witness",
                "min(IF(is_witness, {}, NULL))",
                "max(IF(is_witness, {}, NULL))",
            ),
            expr(f"count_if(is_witness) = {k} AS witnessed"),
        )
    )
    leaves = prepare_lookup_table(
        _group_by_ancestor(
            ranked, "rank", "id, lon, lat, x, y, z", keys
        ).withColumnRenamed("node", "parent")
    )

    lower_bound = f"{_distance_to_centre('node')} - node_radius - {MARGIN_M}D"
    point_window = Window.partitionBy("id")
    upper_bound = F.min(
        expr(f"IF(witnessed, {_distance_to_centre('witness')} + witness_radius, NULL)")
    )
    # This first window sorts the points. Broadcast joins preserve that order, so expanded nodes need no sort.
    # If ``reach`` were nullable, the leaf bounds would be evaluated a second time just for the null check.
    max_chord = lit(arc_to_chord_m(within_m))
    frontier = _with_root_node(points, "parent").withColumn(
        "reach", coalesce(F.min(max_chord).over(point_window), max_chord)
    )
    for level_nodes in _split_by_level(nodes, levels):
        expanded = frontier.join(level_nodes, [*keys, "parent"]).filter(
            f"{lower_bound} <= reach"
        )
        frontier = expanded.select(
            *points.columns,
            *AXES,
            col("node").alias("parent"),
            expr(lower_bound).alias("gap"),
            least("reach", upper_bound.over(point_window)).alias("reach"),
        ).filter("gap <= reach")
    # Use every second target in a leaf to tighten the bound, leaving only a few rows per point to sort.
    sampled_children = (
        [f"get(children, {n}).{axis}" for axis in AXES]
        for n in range(0, 2**FANOUT_BITS, 2)
    )
    sample_distances = ", ".join(
        f"coalesce({chord_distance_sql(AXES, child)}, double('Infinity'))"
        for child in sampled_children
    )
    distance = expr(distance_m("lon", "lat", "target.lon", "target.lat")).alias(
        "distance_m"
    )
    candidates = (
        frontier.join(leaves, [*keys, "parent"])
        .withColumn(
            "reach",
            expr(f"least(reach, get(sort_array(array({sample_distances})), {k - 1}))"),
        )
        .withColumn("target", explode("children"))
        .filter(
            f"{chord_distance_sql(AXES, [f'target.{axis}' for axis in AXES])} - {MARGIN_M}D <= reach"
        )
        .select(*points.columns, col("target.id").alias("target_id"), distance)
    )
    return top_n_per_key(candidates, ["id"], ["distance_m", "target_id"], k).filter(
        col("distance_m") <= within_m
    )


def _expand_nodes(
    frontier: DataFrame, level_nodes: DataFrame, intersects: str, contained: str
) -> DataFrame:
    """Replace each open node with its children matching ``intersects``. ``contained`` ones are not expanded further.

    Their totals are carried forward under a negative join key, which never matches and avoids shuffle skew.
    """
    return frontier.join(
        level_nodes, expr(f"open = parent AND {intersects}"), "left"
    ).selectExpr(
        "id",
        "lon",
        "lat",
        *AXES,
        f"IF(node IS NULL OR {contained}, -1 - abs(open), node) AS open",
        f"IF(node IS NOT NULL AND {contained}, node_tallies, tallies) AS tallies",
    )


def _expand_nodes_in_page(
    frontier: DataFrame, intersects: str, contained: str
) -> DataFrame:
    """Expand open nodes like ``_expand_nodes``, using their nested ``children`` instead of a join."""
    point_cols = ["id", "lon", "lat", *AXES]
    return (
        frontier.withColumn("child", explode_outer("children"))
        .filter(f"tallies IS NOT NULL OR {intersects}")
        .selectExpr(
            *point_cols,
            f"IF({contained}, child.node_tallies, tallies) AS tallies",
            f"IF({contained}, NULL, child.children) AS children",
        )
    )


def _build_pages(ranked: DataFrame, nested_levels: Sequence[DataFrame]) -> DataFrame:
    """Build one row per page ``node``, with ``nested_levels`` and their sites nested in ``children``.

    Sites and nodes are shuffled directly to their page and nested there. They are numbered
    contiguously, so the children of a page's n-th node are the n-th slice of the level below.
    """
    xyz_fields = ", ".join(
        f"{coordinate} AS {axis}"
        for axis, coordinate in xyz("site.lon", "site.lat").items()
    )
    site_struct = (
        f"struct(site.lon, site.lat, {xyz_fields}, site.word, site.count, site.bits)"
    )
    pages = _group_by_ancestor(
        ranked, "rank", "rank, lon, lat, word, count, bits", levels=PAGE_LEVEL
    )
    pages = pages.selectExpr(
        "node", f"transform(sort_array(children), site -> {site_struct}) AS below"
    )

    fanout = 2**FANOUT_BITS
    fields = ["node_x", "node_y", "node_z", "node_radius", "node_tallies"]
    child_struct = f"struct(own.{', own.'.join(fields)}, slice(below, {fanout} * n + 1, {fanout}) AS children)"
    for level, nodes in enumerate(reversed(nested_levels), 1):
        joined = pages.join(
            _group_by_ancestor(
                nodes, "node", f"node, {', '.join(fields)}", levels=PAGE_LEVEL - level
            ),
            "node",
        )
        pages = joined.selectExpr(
            "node",
            f"transform(sort_array(children), (own, n) -> {child_struct}) AS below",
        )
    return pages.withColumnRenamed("below", "children")


def count_within_distance(
    points: DataFrame, targets: DataFrame, radius_m: float, label_col: str
) -> DataFrame:
    """Return the ``target_count`` and ``label_count`` within ``radius_m`` for each point ``id``.

    ``label_count`` is the exact distinct count of non-null labels. Nodes fully inside the radius
    use their pre-aggregated totals, so only targets near the boundary are checked individually.
    Labels are encoded as a bitmap of 64-bit words, which makes their union a simple aggregate.
    """
    labelled = checkpoint(targets.select("lon", "lat", label_col))
    labels, _ = number_rows(
        labelled.select(label_col).dropna().distinct(), [label_col], "number"
    )
    sites = (
        labelled.join(prepare_lookup_table(labels), label_col, "left")
        .groupBy("lon", "lat", expr("coalesce(number div 64, 0) AS word"))
        .agg(
            expr("count(*) AS count"),
            expr("bit_or(shiftleft(1L, int(number % 64))) AS bits"),
        )
    )
    ranked, levels = _rank_along_curve(sites, [])
    levels = range(1, max(levels.stop, PAGE_LEVEL + 1))
    total_aggs = [expr("sum(count) AS count"), expr("bit_or(bits) AS bits")]
    extent_aggs = [
        expr(f"{func}({axis}) AS {func}_{axis}")
        for func in ("min", "max")
        for axis in AXES
    ]
    nodes = (
        _assign_nodes(ranked, levels)
        .groupBy("level", "node", "word")
        .agg(*extent_aggs, *total_aggs)
        .groupBy("level", "node")
        .agg(
            *_bounding_sphere_aggs("node", "min(min_{})", "max(max_{})"),
            *(
                expr(f"(max(max_{axis}) - min(min_{axis})) / 2 AS half_{axis}")
                for axis in AXES
            ),
            expr("collect_list(struct(word, count, bits)) AS node_tallies"),
        )
    )
    level_tables = _split_by_level(nodes, levels)
    upper_levels = level_tables[: 1 - PAGE_LEVEL]
    nested_levels = level_tables[1 - PAGE_LEVEL :]

    outer_radius = f"{arc_to_chord_m(radius_m) + MARGIN_M}D"
    inner_radius = f"{arc_to_chord_m(radius_m) - MARGIN_M}D"
    intersects, child_intersects = (
        f"{_distance_to_centre(sphere)} - {sphere}_radius <= {outer_radius}"
        for sphere in ("node", "child.node")
    )
    contained, child_contained = (
        f"{_distance_to_centre(sphere)} + {sphere}_radius <= {inner_radius}"
        for sphere in ("node", "child.node")
    )
    frontier = _with_root_node(points, "open").withColumn(
        "tallies", lit(None).cast(nodes.schema["node_tallies"].dataType)
    )
    for level_nodes in upper_levels:
        frontier = _expand_nodes(frontier, level_nodes, intersects, contained)
    # Page bounding spheres overlap heavily. Filtering on their children's spheres and boxes prunes far more pages.
    near_bbox = " AND ".join(
        f"abs({axis} - node_{axis}) - half_{axis} <= {outer_radius}" for axis in AXES
    )
    has_child_in_range = (
        nested_levels[0]
        .filter(
            (col("parent") == col("open").outer())
            & expr(f"{near_bbox} AND {intersects}")
        )
        .exists()
    )
    # To keep the shuffle small, only rows that expand a page carry coordinates, and only as lon/lat.
    coordinates = (
        f"IF(tallies IS NULL, {axis}, NULL) AS {axis}" for axis in ("lon", "lat")
    )
    frontier = frontier.filter(
        col("tallies").isNotNull() | has_child_in_range
    ).selectExpr("id", *coordinates, "open", "tallies")
    frontier = with_xyz(
        frontier.join(
            prepare_lookup_table(_build_pages(ranked, nested_levels)),
            expr("open = node"),
            "left",
        )
    )
    for _ in nested_levels:
        frontier = _expand_nodes_in_page(frontier, child_intersects, child_contained)

    chord_distance = chord_distance_sql(AXES, [f"site.{axis}" for axis in AXES])
    exact_check = f"{distance_m('lon', 'lat', 'site.lon', 'site.lat')} <= {radius_m}D"
    in_range = f"{chord_distance} <= {outer_radius} AND ({chord_distance} <= {inner_radius} OR {exact_check})"
    return (
        frontier.withColumn("site", explode_outer("children"))
        .filter(f"tallies IS NOT NULL OR {in_range}")
        .selectExpr(
            "id",
            "inline_outer(coalesce(tallies, array(struct(site.word, site.count, site.bits))))",
        )
        .groupBy("id", "word")
        .agg(*total_aggs)
        .unionByName(points.select("id"), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            expr("coalesce(sum(count), 0) AS target_count"),
            expr("coalesce(sum(bit_count(bits)), 0) AS label_count"),
        )
    )
