"""Decode geometry into native columns, so that it can be filtered, joined and grouped in Spark SQL."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, concat, get, lit, struct, when

from terracut.functions.boxes import BBOX_FIELDS
from terracut.functions.columns import with_struct_fields
from terracut.functions.runs import run_offsets, run_indices, positions_in_runs
from terracut.functions.sphere import EARTH_RADIUS_M
from terracut.functions.wkb import (
    GEOMETRY_TYPE_NAMES,
    LINESTRING,
    DIMENSION_SUFFIXES,
    MULTILINESTRING,
    MULTIPOLYGON,
    POLYGON,
    SHELL,
    GeometryBatch,
)

EDGE_FIELDS = ("x1", "y1", "x2", "y2")
EDGE_TYPE = "struct<x1: double, y1: double, x2: double, y2: double>"

_LINEAR = (LINESTRING, MULTILINESTRING)
_POLYGONAL = (POLYGON, MULTIPOLYGON)
IS_LINEAR = f"kind IN {_LINEAR}"
IS_POLYGONAL = f"kind IN {_POLYGONAL}"

# Above this magnitude, products of coordinates could overflow.
MAX_COORDINATE = 1e100

_SUMMARY_SCHEMA = "kind int, mark int, positions int, finite boolean, xmin double, ymin double, xmax double, ymax double"
_PATHS_SCHEMA = f"paths array<struct<part: int, role: int, closed: boolean, edges: array<{EDGE_TYPE}>>>"


def _summary(batch: GeometryBatch, xy: np.ndarray) -> dict[str, pa.Array]:
    vertex_offsets = run_offsets(batch.size)[batch.first_path]
    vertex_counts = np.diff(vertex_offsets)
    has_vertices = vertex_counts > 0
    is_unparsed = batch.kind == 0
    starts = vertex_offsets[:-1][has_vertices]
    bounds = np.zeros((len(has_vertices), 4))
    is_finite = has_vertices.copy()
    bounds[has_vertices] = np.hstack(
        [np.fmin.reduceat(xy, starts), np.fmax.reduceat(xy, starts)]
    )
    is_finite[has_vertices] = np.logical_and.reduceat(
        np.abs(xy.ravel()) < MAX_COORDINATE, 2 * starts
    )
    return {
        "kind": pa.array(batch.kind, pa.int32(), mask=is_unparsed),
        "mark": pa.array(batch.mark, pa.int32(), mask=is_unparsed),
        "positions": pa.array(vertex_counts, pa.int32()),
        "finite": pa.array(is_finite),
        **{
            name: pa.array(bound, mask=~has_vertices | np.isnan(bound))
            for name, bound in zip(BBOX_FIELDS, bounds.T)
        },
    }


def _extract_edges(batch: GeometryBatch, xy: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each path's closed flag (as stored) and edge count, and each edge's start and end vertex indices."""
    sizes = batch.size
    path_starts = run_offsets(batch.size)[:-1]
    has_vertices = sizes > 0
    is_closed = ~has_vertices
    is_closed[has_vertices] = (
        xy[path_starts[has_vertices]] == xy[(path_starts + sizes - 1)[has_vertices]]
    ).all(axis=1)
    needs_closing_edge = (sizes == 1) | ((batch.role >= SHELL) & ~is_closed)
    edge_counts = sizes - has_vertices + needs_closing_edge
    base_idx = np.repeat(path_starts, edge_counts)
    local_idx = positions_in_runs(edge_counts)
    return (
        is_closed,
        edge_counts,
        base_idx + local_idx,
        base_idx + (local_idx + 1) % np.repeat(sizes, edge_counts),
    )


def _build_paths_array(batch: GeometryBatch, xy: np.ndarray) -> pa.Array:
    is_closed, edge_counts, start_idx, end_idx = _extract_edges(batch, xy)
    edges = pa.StructArray.from_arrays([*xy[start_idx].T, *xy[end_idx].T], EDGE_FIELDS)
    fields = {
        "part": pa.array(batch.part, pa.int32()),
        "role": pa.array(batch.role, pa.int32()),
        "closed": pa.array(is_closed),
        "edges": pa.ListArray.from_arrays(run_offsets(edge_counts), edges),
    }
    return pa.ListArray.from_arrays(batch.first_path, _to_struct_array(fields))


def _to_struct_array(fields: dict[str, pa.Array]) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _read_summaries(values: pa.Array) -> pa.Array:
    batch = GeometryBatch(values)
    return _to_struct_array(_summary(batch, batch.positions()))


def _read_shapes(values: pa.Array) -> pa.Array:
    batch = GeometryBatch(values)
    xy = batch.positions()
    return _to_struct_array(
        {**_summary(batch, xy), "paths": _build_paths_array(batch, xy)}
    )


def _read_measures(values: pa.Array) -> pa.Array:
    batch = GeometryBatch(values)
    xy = batch.positions()
    _, edge_counts, start_idx, end_idx = _extract_edges(batch, xy)
    # Compute unit vectors in a local frame at each path's first vertex to preserve precision for small geometries.
    origin = xy[np.repeat(run_offsets(batch.size)[:-1], batch.size)]
    (dlon, dlat), lat, origin_lat = (
        np.radians(xy - origin).T,
        np.radians(xy[:, 1]),
        np.radians(origin[:, 1]),
    )
    versine_term = 2 * np.cos(lat) * np.sin(dlon / 2) ** 2
    east = np.cos(lat) * np.sin(dlon)
    north = np.sin(dlat) + versine_term * np.sin(origin_lat)
    unit_vectors = np.array(
        [east, north, np.cos(dlat) - versine_term * np.cos(origin_lat)]
    )
    a = unit_vectors[:, start_idx]
    b = unit_vectors[:, end_idx]
    triangle_areas = 2 * np.arctan2(
        a[0] * b[1] - a[1] * b[0], 1 + a[2] + b[2] + (a * b).sum(axis=0)
    )
    arc_lengths = 2 * np.arctan2(
        np.linalg.norm(a - b, axis=0), np.linalg.norm(a + b, axis=0)
    )

    path_idx = run_indices(edge_counts)
    ring_areas = np.abs(
        np.bincount(path_idx, triangle_areas, len(edge_counts))
    ) * np.where(batch.role == SHELL, 1, -1)
    area = np.bincount(batch.row, ring_areas, len(values)) * EARTH_RADIUS_M**2
    length = np.bincount(batch.row[path_idx], arc_lengths, len(values)) * EARTH_RADIUS_M
    has_vertices = np.bincount(batch.row, batch.size, len(values)) > 0
    is_polygon, is_line = (
        has_vertices & np.isin(batch.kind, kinds) for kinds in (_POLYGONAL, _LINEAR)
    )
    measures = {
        "area_m2": (area, is_polygon),
        "perimeter_m": (length, is_polygon),
        "length_m": (length, is_line),
    }
    return _to_struct_array(
        {
            name: pa.array(measure, mask=~is_applicable)
            for name, (measure, is_applicable) in measures.items()
        }
    )


def to_edge_matrix(edge_lists: pa.Array) -> tuple[np.ndarray, list[int]]:
    """Flatten Arrow edge lists into one matrix of x1, y1, x2 and y2, and return it with the list offsets."""
    edges = np.column_stack(
        [field.to_numpy() for field in edge_lists.flatten().flatten()]
    )
    return (
        edges,
        run_offsets(edge_lists.value_lengths().fill_null(0).to_numpy()).tolist(),
    )


def to_edge_matrices(edge_lists: pa.Array) -> list[np.ndarray]:
    """Return one matrix per edge list, in the format of ``to_edge_matrix``."""
    edges, offsets = to_edge_matrix(edge_lists)
    return [edges[start:end] for start, end in pairwise(offsets)]


def with_geometry_summary(df: DataFrame) -> DataFrame:
    """Add summary columns for ``geometry`` without transferring its vertices to the JVM.

    ``kind`` (geometry type) and ``mark`` (dimension code) are null for null or malformed geometry.
    ``positions`` is the stored vertex count, and ``xmin``, ``ymin``, ``xmax`` and ``ymax`` are the
    extent, null if there are no vertices. ``finite`` is true if there are vertices and every x and
    y is smaller in magnitude than ``MAX_COORDINATE``.
    """
    return with_struct_fields(
        df, arrow_udf(_read_summaries, _SUMMARY_SCHEMA)("geometry")
    )


def with_geometry_paths(df: DataFrame) -> DataFrame:
    """Add the ``with_geometry_summary`` columns plus ``paths``: the geometry's points, lines and rings as edges.

    Each path has a ``role``, a ``part`` shared by the rings of one polygon, and ``edges`` from
    ``x1, y1`` to ``x2, y2``. Rings are implicitly closed, and ``closed`` indicates whether they
    were stored closed. A single vertex becomes one zero-length edge.
    """
    decode_udf = arrow_udf(_read_shapes, f"{_SUMMARY_SCHEMA}, {_PATHS_SCHEMA}")
    return with_struct_fields(df, decode_udf("geometry"))


def with_measures(df: DataFrame) -> DataFrame:
    """Add a polygon's ``area_m2`` and ``perimeter_m``, or a line's ``length_m``; null for other or empty geometry.

    Edges are great-circle arcs and rings are implicitly closed. Holes are subtracted, and the lobes
    of a self-intersecting ring offset each other. The sums are computed while decoding the batch,
    which is several times cheaper than transferring every edge to the JVM for aggregation.
    """
    measure_udf = arrow_udf(
        _read_measures, "area_m2 double, perimeter_m double, length_m double"
    )
    return with_struct_fields(df, measure_udf("geometry"))


def with_geometry_bbox(df: DataFrame) -> DataFrame:
    """Replace ``bbox`` with the geometry's extent in double precision; null if it has no vertices."""
    summary_df = with_geometry_summary(
        df.select(struct("*").alias("feature"), "geometry")
    )
    bbox = when(col("positions") > 0, struct(*BBOX_FIELDS))
    return summary_df.select(
        col("feature").withField("bbox", bbox).alias("feature")
    ).select("feature.*")


def geometry_type_name() -> Column:
    """Return the WKT type name, such as ``MULTIPOLYGON Z``, from the geometry summary columns."""
    return concat(
        get(lit([name.upper() for name in GEOMETRY_TYPE_NAMES]), "kind"),
        get(lit(list(DIMENSION_SUFFIXES)), "mark"),
    )
