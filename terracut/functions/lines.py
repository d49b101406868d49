"""Build line geometries from clipped edges, and simplify existing lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from terracut.functions.runs import run_offsets, positions_in_runs
from terracut.functions.shapes import to_edge_matrices
from terracut.functions.wkb import (
    LINESTRING,
    MULTILINESTRING,
    GeometryBatch,
    encode_lines,
)


def _chain_edges(edges: np.ndarray) -> list[np.ndarray]:
    breaks = np.flatnonzero((edges[1:, :2] != edges[:-1, 2:]).any(axis=1)) + 1
    return [
        np.concatenate([run[:1, :2], run[:, 2:]]) for run in np.split(edges, breaks)
    ]


def edges_to_line_wkb(edges: Column | str) -> Column:
    """Merge edges into WKB lines, starting a new line wherever an edge doesn't begin at the previous edge's end."""

    def encode(edge_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                encode_lines(_chain_edges(row)) if len(row) else None
                for row in to_edge_matrices(edge_lists)
            ],
            pa.binary(),
        )

    return arrow_udf(encode, "binary")(edges)


def _douglas_peucker(
    xy: np.ndarray, first: np.ndarray, last: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of vertices to keep. Each pass splits the pending ranges of all lines at once, without recursion."""
    keep_mask = np.zeros(len(xy), bool)
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        interior_counts = last - first - 1
        starts = run_offsets(interior_counts)[:-1]
        vertex_idx = np.repeat(first + 1, interior_counts) + positions_in_runs(
            interior_counts
        )
        chord = np.repeat(xy[last] - xy[first], interior_counts, axis=0)
        offset = xy[vertex_idx] - np.repeat(xy[first], interior_counts, axis=0)
        length_sq = (chord * chord).sum(axis=1)
        projection = (
            (offset * chord).sum(axis=1) / np.where(length_sq > 0, length_sq, 1)
        ).clip(0, 1)
        distance = np.hypot(*(offset - projection[:, None] * chord).T)
        max_distance = np.maximum.reduceat(distance, starts)
        farthest = np.minimum.reduceat(
            np.where(
                distance == np.repeat(max_distance, interior_counts),
                vertex_idx,
                len(xy),
            ),
            starts,
        )
        needs_split = max_distance > tolerance
        keep_mask[farthest[needs_split]] = True
        first = np.r_[first[needs_split], farthest[needs_split]]
        last = np.r_[farthest[needs_split], last[needs_split]]
    return keep_mask


def simplified(geometry: Column | str, tolerance: float) -> Column:
    """Simplify lines in 2D with Douglas-Peucker, returning a struct of ``simplified`` and ``positions_before``.

    ``simplified`` is null unless the geometry is a non-empty LineString or MultiLineString.
    """

    def simplify(values: pa.Array) -> pa.Array:
        batch = GeometryBatch(values)
        xy = batch.positions()
        offsets = run_offsets(batch.size)
        vertex_counts = np.diff(offsets[batch.first_path])
        row_mask = np.isin(batch.kind, (LINESTRING, MULTILINESTRING)) & (
            vertex_counts > 0
        )
        path_mask = row_mask[batch.row] & (batch.size > 0)
        with np.errstate(invalid="ignore", over="ignore"):
            keep_mask = _douglas_peucker(
                xy, offsets[:-1][path_mask], offsets[1:][path_mask] - 1, tolerance
            )
        paths = np.split(xy[keep_mask], run_offsets(keep_mask)[offsets[1:-1]])
        encoded = [
            (
                encode_lines(paths[start:end], multi=kind == MULTILINESTRING)
                if is_line
                else None
            )
            for is_line, kind, start, end in zip(
                row_mask, batch.kind, batch.first_path, batch.first_path[1:]
            )
        ]
        fields = [pa.array(encoded, pa.binary()), pa.array(vertex_counts, pa.int32())]
        return pa.StructArray.from_arrays(fields, ["simplified", "positions_before"])

    return arrow_udf(simplify, "simplified binary, positions_before int")(geometry)
