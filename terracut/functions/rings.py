"""Polygon overlay steps that can't be expressed in SQL: exact edge intersection and ring assembly."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from terracut.functions.runs import run_offsets, run_indices, positions_in_runs
from terracut.functions.shapes import to_edge_matrices, to_edge_matrix
from terracut.functions.wkb import encode_polygons

Position = tuple[float, float]
Ring = list[Position]

# Fixed-point scale factor. It converts coordinates to Python integers for exact arithmetic.
_SCALE = 2**90

# Relative tolerance for trusting the sign of a floating-point product. Actual rounding error is much smaller.
_MARGIN = 1e-9
# Coordinates below this magnitude can lose precision in the fixed-point conversion.
_TINY_COORDINATE = 2.0**-37

_PAIR_BATCH_SIZE = 200_000
_REAL, _WHOLE = pa.float64(), pa.int32()
_INTERSECTIONS_TYPE = pa.list_(
    pa.struct(
        {
            "number": _WHOLE,
            "t": _REAL,
            "x": _REAL,
            "y": _REAL,
            "port": _WHOLE,
            "starboard": _WHOLE,
        }
    )
)


def _to_fixed_point(edges: np.ndarray) -> list[list[int]]:
    return [list(map(int, edge)) for edge in (edges * float(_SCALE)).tolist()]


def _project_onto_edge(
    edge: list[int], others: Iterable[list[int]]
) -> Iterator[tuple[int, ...]]:
    """Yield the edges whose projection overlaps ``edge``, as local ``u1, v1, u2, v2`` with ``u1 <= u2``.

    ``u`` runs along the edge from 0 to its squared length, and ``v`` is positive to its left.
    """
    x = edge[0]
    y = edge[1]
    dx = edge[2] - edge[0]
    dy = edge[3] - edge[1]
    length_sq = dx * dx + dy * dy
    for x1, y1, x2, y2 in others:
        u1 = dx * (x1 - x) + dy * (y1 - y)
        u2 = dx * (x2 - x) + dy * (y2 - y)
        if (u1 > 0 or u2 > 0) and (u1 < length_sq or u2 < length_sq):
            v1 = dx * (y1 - y) - dy * (x1 - x)
            v2 = dx * (y2 - y) - dy * (x2 - x)
            yield (u1, v1, u2, v2) if u1 <= u2 else (u2, v2, u1, v1)


def _intersect_edge(edge: list[int], others: Iterable[list[int]]) -> Iterator[tuple]:
    """Yield an edge's endpoints and intersections with ``others``, with the change in polygon coverage on each side."""
    x = edge[0]
    y = edge[1]
    dx = edge[2] - edge[0]
    dy = edge[3] - edge[1]
    length_sq = dx * dx + dy * dy
    projected_edges = list(_project_onto_edge(edge, others))
    split_points = {0, length_sq}
    for u1, v1, u2, v2 in projected_edges:
        if v1 == 0 or v2 == 0:
            split_points.update((u1 if v1 == 0 else 0, u2 if v2 == 0 else 0))
        elif (v1 < 0) != (v2 < 0):
            split_points.add(Fraction(u2 * v1 - u1 * v2, v1 - v2))

    prev_left = prev_right = 0
    for start, end in pairwise(sorted(u for u in split_points if 0 <= u <= length_sq)):
        # Cast a ray to each side of the segment's midpoint; an odd crossing count means that side is inside.
        left = right = 0
        numerator, denominator = (start + end).as_integer_ratio()
        for u1, v1, u2, v2 in projected_edges:
            if (weight2 := numerator - 2 * u1 * denominator) >= 0 and (
                weight1 := 2 * u2 * denominator - numerator
            ) > 0:
                v = v1 * weight1 + v2 * weight2
                left, right = left ^ (v > 0), right ^ (v < 0)
        numerator = start.numerator
        denominator = start.denominator * length_sq
        split_x = (x * denominator + dx * numerator) / (denominator * _SCALE)
        split_y = (y * denominator + dy * numerator) / (denominator * _SCALE)
        yield numerator / denominator, split_x, split_y, left - prev_left, right - prev_right
        prev_left, prev_right = left, right
    yield 1.0, edge[2] / _SCALE, edge[3] / _SCALE, 0, 0


def _screen(edges: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, ...]:
    """Prefilter edge pairs in floating point, using the local coordinates of ``_project_onto_edge``.

    Returns four masks: whether the other edge's projection may overlap the edge, whether they may
    intersect other than at a shared endpoint, and if not, whether the other edge crosses the left
    ray and the right ray cast from the edge's midpoint.
    """
    (dx, dy), endpoints = (edges[:, 2:] - edges[:, :2]).T, others.reshape(-1, 2, 2)
    (px, py), length_sq = (endpoints - edges[:, None, :2]).T, dx * dx + dy * dy
    u, v = dx * px + dy * py, dx * py - dy * px
    tolerance = (
        _MARGIN * (np.abs(dx) + np.abs(dy)) * (np.abs(px) + np.abs(py)).max(axis=0)
    )
    may_overlap = (u.max(axis=0) > -tolerance) & (u.min(axis=0) < length_sq + tolerance)

    is_shared = (
        (endpoints == edges[:, None, :2]).all(axis=2)
        | (endpoints == edges[:, None, 2:]).all(axis=2)
    ).T
    is_left, is_right = v > tolerance, v < -tolerance
    same_side = (is_left | is_shared).all(axis=0) | (is_right | is_shared).all(axis=0)
    # Otherwise the other edge crosses this edge's line. They are disjoint if this edge is entirely on one side of it.
    orientations = (
        v[0] * u[1] - v[1] * u[0] + np.outer([0, 1], length_sq * (v[1] - v[0]))
    )
    error_bound = tolerance * (
        np.abs(u).sum(axis=0) + np.abs(v).sum(axis=0) + length_sq
    )
    is_disjoint = (orientations > error_bound).all(axis=0) | (
        orientations < -error_bound
    ).all(axis=0)
    side = np.where(
        same_side,
        is_left.any(axis=0) * 1 - is_right.any(axis=0),
        np.sign(orientations[0]) * np.sign(u[1] - u[0]),
    )

    magnitudes = np.abs(np.hstack([edges, others]))
    is_tiny = ((magnitudes > 0) & (magnitudes < _TINY_COORDINATE)).any(axis=1)
    crosses_ray = (2 * u[0] <= length_sq) != (2 * u[1] <= length_sq)
    needs_exact = may_overlap & ~same_side & ~is_disjoint | is_tiny
    return (
        may_overlap | is_tiny,
        needs_exact,
        crosses_ray & (side > 0),
        crosses_ray & (side < 0),
    )


def _intersect_edge_batch(
    edges: np.ndarray,
    ring_edges: np.ndarray,
    ring_starts: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Intersect each edge with its slice of ``ring_edges``, returning split points prefixed with the edge index.

    Most edges have no intersections and yield only their endpoints. Only the rest use exact arithmetic.
    """
    edge_idx = run_indices(counts)
    other_idx = np.repeat(ring_starts, counts) + positions_in_runs(counts)
    with np.errstate(over="ignore", invalid="ignore"):
        may_overlap, *masks = _screen(edges[edge_idx], ring_edges[other_idx])
    candidate_counts, left_crossings, right_crossings = (
        np.bincount(edge_idx[mask], minlength=len(edges)) for mask in masks
    )
    indices = np.arange(len(edges))
    zeros = np.zeros(len(edges))
    offsets = run_offsets(counts)
    starts = np.column_stack(
        [indices, zeros, edges[:, :2], left_crossings % 2, right_crossings % 2]
    )
    ends = np.column_stack([indices, zeros + 1, edges[:, 2:], zeros, zeros])
    exact_points = []
    for i, scaled_edge in zip(
        np.flatnonzero(candidate_counts).tolist(),
        _to_fixed_point(edges[candidate_counts > 0]),
    ):
        pair_slice = slice(offsets[i], offsets[i + 1])
        exact_points += [
            (i, *point)
            for point in _intersect_edge(
                scaled_edge,
                _to_fixed_point(
                    ring_edges[other_idx[pair_slice][may_overlap[pair_slice]]]
                ),
            )
        ]
    return np.vstack(
        [
            starts[candidate_counts == 0],
            ends[candidate_counts == 0],
            np.reshape(exact_points, (-1, 6)),
        ]
    )


def cut_batch(own: pa.Array, others: pa.Array) -> pa.Array:
    """Compute ``edge_intersections`` for two Arrow columns of edge arrays."""
    (edges, offsets), (ring_edges, ring_offsets) = to_edge_matrix(own), to_edge_matrix(
        others
    )
    row_idx = run_indices(np.diff(offsets))
    edge_numbers = positions_in_runs(np.diff(offsets))
    ring_starts = np.array(ring_offsets[:-1])
    counts = np.diff(ring_offsets)
    bbox_min, bbox_max = (
        ufunc.reduceat(ring_edges[:, :2], ring_starts)[row_idx]
        for ufunc in (np.minimum, np.maximum)
    )
    starts, ends = edges[:, :2], edges[:, 2:]
    overlaps_bbox = (
        (np.maximum(starts, ends) >= bbox_min) & (np.minimum(starts, ends) <= bbox_max)
    ).all(axis=1)
    candidates = np.flatnonzero(overlaps_bbox & (starts != ends).any(axis=1))

    chunks = np.split(
        candidates,
        np.flatnonzero(
            np.diff(np.cumsum(counts[row_idx[candidates]]) // _PAIR_BATCH_SIZE)
        )
        + 1,
    )
    chunk_results = [
        _intersect_edge_batch(
            edges[chunk],
            ring_edges,
            ring_starts[row_idx[chunk]],
            counts[row_idx[chunk]],
        )
        for chunk in chunks
    ]
    edge_idx = np.concatenate(
        [
            chunk[points[:, 0].astype(int)]
            for chunk, points in zip(chunks, chunk_results)
        ]
    )
    order = np.argsort(edge_idx, kind="stable")
    columns = [edge_numbers[edge_idx[order]], *np.vstack(chunk_results)[order, 1:].T]
    points = pa.StructArray.from_arrays(
        columns, _INTERSECTIONS_TYPE.value_type.names
    ).cast(_INTERSECTIONS_TYPE.value_type)
    return pa.ListArray.from_arrays(
        run_offsets(np.bincount(row_idx[edge_idx], minlength=len(own))), points
    )


def edge_intersections(edges: Column | str, ring_edges: Column | str) -> Column:
    """Return the endpoints and ring intersections of each edge whose bbox intersects the polygon's bbox.

    Each point has the edge's ``number``, the fraction ``t`` along the edge, and its ``x`` and ``y``.
    ``port`` (left) and ``starboard`` (right) are 1 where that side of the edge enters the polygon,
    and -1 where it exits. Coordinates are rounded once from their exact values, so all edges
    through a point produce identical coordinates for it.
    """
    return arrow_udf(cut_batch, from_arrow_type(_INTERSECTIONS_TYPE))(edges, ring_edges)


def _trace_rings(edges: list[list[float]]) -> Iterator[Ring]:
    """Traverse edges, always taking the leftmost turn, and yield a ring whenever a vertex is revisited."""
    adjacency: dict[Position, list[Position]] = defaultdict(list)
    for x1, y1, x2, y2 in sorted(edges):
        adjacency[x1, y1].append((x2, y2))

    def turn_angle(previous: Position, current: Position, candidate: Position) -> float:
        ax = current[0] - previous[0]
        ay = current[1] - previous[1]
        bx = candidate[0] - current[0]
        by = candidate[1] - current[1]
        return math.atan2(ax * by - ay * bx, ax * bx + ay * by)

    unvisited_edges = {
        (start, end): None for start, ends in adjacency.items() for end in ends
    }
    while unvisited_edges:
        (previous, current), _ = unvisited_edges.popitem()
        path, visited = [previous], {previous: 0}
        while True:
            if current in visited:
                yield [*path[visited[current] :], current]
                while path[-1] != current:
                    del visited[path.pop()]
            else:
                visited[current] = len(path)
                path.append(current)
            previous, current = current, max(
                adjacency[current],
                key=lambda candidate: turn_angle(previous, current, candidate),
                default=None,
            )
            if unvisited_edges.pop((previous, current), True):
                break


def _signed_area(ring: Ring) -> float:
    x, y = ring[0]
    return sum(
        (x1 - x) * (y2 - y) - (x2 - x) * (y1 - y)
        for (x1, y1), (x2, y2) in pairwise(ring)
    )


def _shell_contains_hole(shell: Ring, hole: Ring) -> bool:
    start, end = max(pairwise(hole), key=lambda edge: math.dist(*edge))
    x = (start[0] + end[0]) / 2
    y = (start[1] + end[1]) / 2
    crossing_edges = (
        (x1, y1, x2, y2)
        for (x1, y1), (x2, y2) in pairwise(shell)
        if (y1 > y) != (y2 > y)
    )
    return (
        sum(
            x1 + (y - y1) / (y2 - y1) * (x2 - x1) > x
            for x1, y1, x2, y2 in crossing_edges
        )
        % 2
        == 1
    )


def _build_polygons(edges: list[list[float]]) -> list[list[Ring]]:
    rings_by_area = sorted((_signed_area(ring), ring) for ring in _trace_rings(edges))
    polygons = [[ring] for area, ring in rings_by_area if area > 0]
    for area, hole in rings_by_area:
        if area < 0 and polygons:
            next(
                (
                    polygon
                    for polygon in polygons[:-1]
                    if _shell_contains_hole(polygon[0], hole)
                ),
                polygons[-1],
            ).append(hole)
    return polygons


def edges_to_polygon_wkb(edges: Column | str) -> Column:
    """Polygonize directed edges (interior on the left) into WKB with simple rings; null if they enclose no area."""

    def polygonize(edge_lists: pa.Array) -> pa.Array:
        geometries = (
            _build_polygons(row.tolist()) for row in to_edge_matrices(edge_lists)
        )
        return pa.array(
            [
                encode_polygons(polygons) if polygons else None
                for polygons in geometries
            ],
            pa.binary(),
        )

    return arrow_udf(polygonize, "binary")(edges)
