"""Parse ISO well-known binary (WKB) one Arrow batch at a time, since Spark has no built-in for it.

A *path* is a sequence of positions: a point, a line or a ring. Nearly all geometries have a single
path and are parsed with vectorized operations. For the rest, only the headers are parsed in Python.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from terracut.functions.runs import run_offsets, run_indices, positions_in_runs

# A WKB type code is 1000 * dimension code + geometry type. The tuples below are indexed by type or dimension code.
POINT, LINESTRING, POLYGON, MULTIPOINT, MULTILINESTRING, MULTIPOLYGON, COLLECTION = (
    range(1, 8)
)
GEOMETRY_TYPE_NAMES = (
    "",
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
    "GeometryCollection",
)
DIMENSION_SUFFIXES = ("", " Z", " M", " ZM")
ORDINATE_COUNTS = (2, 3, 3, 4)

# Path roles. The first three have the same values as the corresponding single-path geometry types.
POSITION, LINE, SHELL, HOLE = range(1, 5)


def _walk(wkb: bytes, offset: int, paths: list) -> tuple[tuple, int]:
    """Parse the geometry at ``offset``, append its paths to ``paths``, and return its tree and end offset."""
    little_endian = wkb[offset]
    uint_format = {0: ">I", 1: "<I"}[little_endian]
    dim_code, geom_type = divmod(
        struct.unpack_from(uint_format, wkb, offset + 1)[0], 1000
    )
    stride = 8 * ORDINATE_COUNTS[dim_code]
    part = len(paths)
    if geom_type == POINT:
        paths.append((part, POSITION, dim_code, little_endian, offset + 5, 1))
        return (geom_type, dim_code, [part]), offset + 5 + stride
    if not POINT < geom_type <= COLLECTION:
        raise ValueError("unknown kind")
    (count,) = struct.unpack_from(uint_format, wkb, offset + 5)
    offset += 9
    if geom_type == LINESTRING:
        paths.append((part, LINE, dim_code, little_endian, offset, count))
        return (geom_type, dim_code, [part]), offset + count * stride
    children = []
    for _ in range(count):
        if geom_type == POLYGON:
            (size,) = struct.unpack_from(uint_format, wkb, offset)
            paths.append(
                (
                    part,
                    HOLE if children else SHELL,
                    dim_code,
                    little_endian,
                    offset + 4,
                    size,
                )
            )
            child = len(paths) - 1
            offset = offset + 4 + size * stride
        else:
            child, offset = _walk(wkb, offset, paths)
            if geom_type != COLLECTION and child[:2] != (geom_type - 3, dim_code):
                raise ValueError("member of another type")
        children.append(child)
    return (geom_type, dim_code, children), offset


class GeometryBatch:
    """A batch of WKB values parsed into flat arrays.

    Per row: ``kind`` (geometry type, 0 if null or malformed) and ``mark`` (dimension code). Per path, in
    storage order: ``row``, ``part`` (shared by the rings of one polygon), ``role``, ``path_mark`` and ``size``.
    ``trees`` holds the nested ``(kind, mark, children)`` structure of rows that aren't a single path; its
    leaves are zero-based path indices within the row.
    """

    def __init__(self, values: pa.Array):
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        # Pad the buffer so header reads stay in bounds even for values shorter than a header.
        self._bytes = b"".join([data or b"", bytes(16)])
        self.trees: dict[int, tuple] = {}
        paths = np.concatenate(
            [self._single_paths(offsets), self._nested_paths(offsets)]
        )
        paths = paths[np.argsort(paths[:, 0], kind="stable")]
        (
            self.row,
            self.part,
            self.role,
            self.path_mark,
            self._little,
            self._start,
            self.size,
        ) = paths.T
        self.width = np.take(ORDINATE_COUNTS, self.path_mark)
        self.first_path = run_offsets(np.bincount(self.row, minlength=len(values)))
        self._empty_nan_points()

    def _read(
        self, dtype: str, offsets: np.ndarray, little_endian: np.ndarray
    ) -> np.ndarray:
        unaligned_view = np.ndarray(
            len(self._bytes) - 7, "<" + dtype, self._bytes, strides=(1,)
        )
        values = unaligned_view[offsets]
        return np.where(little_endian, values, values.byteswap())

    def _single_paths(self, offsets: np.ndarray) -> np.ndarray:
        start = offsets[:-1]
        byte_order = np.frombuffer(self._bytes, np.uint8)[start]
        dim_code, geom_type = np.divmod(
            self._read("u4", start + 1, byte_order).astype(np.int64), 1000
        )
        coords_start = start + 1 + 4 * geom_type.clip(POINT, POLYGON)
        size = np.where(
            geom_type == POINT,
            1,
            self._read("u4", coords_start - 4, byte_order).astype(np.int64),
        )
        has_one_ring = (geom_type == POLYGON) & (
            self._read("u4", start + 5, byte_order) == 1
        )
        is_single_path = (
            (byte_order <= 1)
            & (dim_code < len(DIMENSION_SUFFIXES))
            & ((geom_type == POINT) | (geom_type == LINESTRING) | has_one_ring)
        )
        is_single_path &= (
            coords_start + 8 * size * np.take(ORDINATE_COUNTS, dim_code, mode="clip")
            == offsets[1:]
        )
        self.kind, self.mark = geom_type * is_single_path, dim_code * is_single_path
        row = np.arange(len(start))
        return np.column_stack(
            [
                row,
                np.zeros_like(row),
                geom_type,
                dim_code,
                byte_order,
                coords_start,
                size,
            ]
        )[is_single_path]

    def _nested_paths(self, offsets: np.ndarray) -> np.ndarray:
        path_records = []
        for row in np.flatnonzero(self.kind == 0).tolist():
            wkb, paths = self._bytes[offsets[row] : offsets[row + 1]], []
            try:
                tree, end = _walk(wkb, 0, paths)
            except (LookupError, ValueError, struct.error, RecursionError):
                continue
            if end == len(wkb):
                self.kind[row], self.mark[row], _ = self.trees[row] = tree
                path_records += [
                    (row, *header, offsets[row] + path_offset, size)
                    for *header, path_offset, size in paths
                ]
        return np.array(path_records, np.int64).reshape(-1, 7)

    def _empty_nan_points(self) -> None:
        points = np.flatnonzero(self.role == POSITION)
        for axis in range(max(ORDINATE_COUNTS)):
            offsets = self._start[points] + 8 * np.minimum(axis, self.width[points] - 1)
            points = points[np.isnan(self._read("f8", offsets, self._little[points]))]
        self.size[points] = 0

    def ordinates(self, num_ordinates: np.ndarray) -> np.ndarray:
        """Return a flat array of ordinates, taking the first ``num_ordinates[i]`` of each position in path ``i``."""
        path_ids = run_indices(self.size)
        position_offsets = self._start[path_ids] + 8 * self.width[
            path_ids
        ] * positions_in_runs(self.size)
        offsets = np.repeat(
            position_offsets, num_ordinates[path_ids]
        ) + 8 * positions_in_runs(num_ordinates[path_ids])
        return self._read(
            "f8", offsets, np.repeat(self._little, self.size * num_ordinates)
        )

    def positions(self) -> np.ndarray:
        """Return the x and y of all positions as an array of shape ``(n, 2)``."""
        return self.ordinates(np.full(len(self.size), 2)).reshape(-1, 2)


def _encode_path(path: Sequence) -> bytes:
    return struct.pack("<I", len(path)) + np.asarray(path, "<f8").tobytes()


def _encode_container(geom_type: int, members: Sequence[bytes]) -> bytes:
    return struct.pack("<BII", 1, geom_type, len(members)) + b"".join(members)


def encode_lines(lines: Sequence[Sequence], multi: bool = False) -> bytes:
    """Encode (x, y) lists as a LineString, or as a MultiLineString if ``multi`` is set or there isn't exactly one."""
    members = [struct.pack("<BI", 1, LINESTRING) + _encode_path(line) for line in lines]
    return (
        _encode_container(MULTILINESTRING, members)
        if multi or len(members) != 1
        else members[0]
    )


def encode_polygons(polygons: Sequence[Sequence[Sequence]]) -> bytes:
    """Encode lists of closed rings as a Polygon, or as a MultiPolygon if there are several."""
    members = [
        _encode_container(POLYGON, [_encode_path(ring) for ring in rings])
        for rings in polygons
    ]
    return members[0] if len(members) == 1 else _encode_container(MULTIPOLYGON, members)
