"""Spatial self-join to find polygons that overlap or touch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from terracut.functions import planar
from terracut.functions.boxes import BBOX_FIELDS
from terracut.operators.districts import DistrictIndex
from terracut.operators.grid import at_level, box_level, cell_of, in_cells
from terracut.operators.outlines import outlines


def _has_start_point_inside(inner: str, outer: str) -> str:
    return f"exists({inner}.starts, start -> {planar.covers(f'{outer}.edges', 'start.x1', 'start.y1')})"


def find_intersecting_pairs(polygons: DataFrame) -> DataFrame:
    """Return each pair of intersecting polygons once. The input needs a unique ``id`` and a ``geometry``.

    The ``a`` and ``b`` structs hold each polygon's non-geometry columns and its ``edges``. Each polygon
    probes its own grid level and all coarser ones. A pair is emitted only in the cell containing the
    minimum corner of its bounding box intersection, which avoids a shuffle to deduplicate.
    """
    passthrough_cols = [name for name in polygons.columns if name != "geometry"]
    first_edges = expr(
        "array_compact(transform(paths, path -> get(path.edges, 0)))"
    ).alias("starts")
    shapes = outlines(polygons).select(
        struct(*passthrough_cols, *BBOX_FIELDS, "edges", first_edges).alias("b")
    )
    bbox_a, bbox_b = ([f"{name}.{bound}" for bound in BBOX_FIELDS] for name in "ab")
    index = DistrictIndex(in_cells(at_level(shapes, box_level(bbox_b)), bbox_b), bbox_b)

    candidates = index.self_join().withColumn("a", col("visitor.b"))
    boundaries_intersect = (
        f"exists(a.edges, edge_a -> {planar.boxes_meet(planar.edge_box('edge_a'), bbox_b)} "
        f"AND exists(b.edges, edge_b -> {planar.edges_meet('edge_a', 'edge_b')}))"
    )
    return candidates.filter(f"""
        {planar.boxes_meet(bbox_a, bbox_b)}
        AND (level > own_level OR a.id < b.id)
        AND cell_x = {cell_of("greatest(a.xmin, b.xmin)")} AND cell_y = {cell_of("greatest(a.ymin, b.ymin)")}
        AND ({_has_start_point_inside("a", "b")} OR {_has_start_point_inside("b", "a")} OR {boundaries_intersect})
    """).select("a", "b")
