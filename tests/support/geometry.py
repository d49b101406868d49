"""Reference geometry routines with exact predicates, implemented independently of the library."""

from __future__ import annotations

import struct
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from io import BytesIO
from itertools import pairwise

import numpy as np

GEOMETRY_TYPES = [
    "POINT",
    "LINESTRING",
    "POLYGON",
    "MULTIPOINT",
    "MULTILINESTRING",
    "MULTIPOLYGON",
    "GEOMETRYCOLLECTION",
]
DIMENSION_SUFFIXES = ["", "Z", "M", "ZM"]
EARTH_RADIUS_M = 6371008.8


def wkb(name: str, content, mark: str = "", order: str = "<") -> bytes:
    """Encode nested (x, y) coordinates as WKB, with dummy Z and M values. GEOMETRYCOLLECTION takes WKB members."""

    def pack_position(xy):
        return struct.pack(f"{order}{2 + len(mark)}d", *xy, *[xy[0] + 7.5] * len(mark))

    def pack_sequence(items, encode):
        return struct.pack(f"{order}I", len(items)) + b"".join(map(encode, items))

    header = struct.pack(
        f"{order}BI",
        order == "<",
        GEOMETRY_TYPES.index(name) + 1 + 1000 * DIMENSION_SUFFIXES.index(mark),
    )
    if name == "POINT":
        return header + pack_position(content)
    if name == "LINESTRING":
        return header + pack_sequence(content, pack_position)
    if name == "POLYGON":
        return header + pack_sequence(
            content, lambda ring: pack_sequence(ring, pack_position)
        )
    if name == "GEOMETRYCOLLECTION":
        return header + pack_sequence(content, bytes)
    return header + pack_sequence(
        content, lambda member: wkb(name.removeprefix("MULTI"), member, mark, order)
    )


def rectangle(west, south, east, north) -> list:
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


@dataclass
class Shape:
    name: str
    mark: str
    points: list
    lines: list
    polygons: list

    @property
    def rings(self) -> list:
        return [ring for polygon in self.polygons for ring in polygon]

    @property
    def positions(self) -> list:
        return self.points + [
            position for path in self.lines + self.rings for position in path
        ]

    @property
    def box(self) -> tuple:
        return bounding_box(self.positions)


def bounding_box(positions) -> tuple:
    if not positions:
        return (None,) * 4
    xs, ys = zip(*positions)
    return min(xs), min(ys), max(xs), max(ys)


def _read(stream: BytesIO) -> Shape:
    order = {b"\0": ">", b"\1": "<"}[stream.read(1)]

    def read_uint32():
        return struct.unpack(f"{order}I", stream.read(4))[0]

    type_code = read_uint32()
    shape = Shape(
        dict(enumerate(GEOMETRY_TYPES, 1))[type_code % 1000],
        DIMENSION_SUFFIXES[type_code // 1000],
        [],
        [],
        [],
    )
    num_dims = 2 + len(shape.mark)

    def read_positions(count):
        return [
            struct.unpack(f"{order}{num_dims}d", stream.read(8 * num_dims))[:2]
            for _ in range(count)
        ]

    if shape.name == "POINT":
        shape.points = [xy for xy in read_positions(1) if not np.isnan(xy).all()]
    elif shape.name == "LINESTRING":
        shape.lines = [read_positions(read_uint32())]
    elif shape.name == "POLYGON":
        shape.polygons = [[read_positions(read_uint32()) for _ in range(read_uint32())]]
    else:
        for member in (_read(stream) for _ in range(read_uint32())):
            if shape.name not in ("GEOMETRYCOLLECTION", f"MULTI{member.name}"):
                raise KeyError(member.name)
            shape.points += member.points
            shape.lines += member.lines
            shape.polygons += member.polygons
    return shape


@cache
def parse(value: bytes | None) -> Shape | None:
    """None for null or unreadable geometry."""
    stream = BytesIO(value)
    try:
        shape = _read(stream)
    except (LookupError, struct.error):
        return None
    return None if stream.read() else shape


def parse_shape_of_type(value: bytes | None, name: str) -> Shape | None:
    """Parse WKB, returning None unless it has the given geometry type or its MULTI variant."""
    shape = parse(value)
    return shape if shape and shape.name.removeprefix("MULTI") == name else None


def ring_edges(rings) -> list:
    return [edge for ring in rings for edge in pairwise(ring + ring[:1])]


def line_edges(lines) -> list:
    return [
        edge for line in lines for edge in pairwise(line if len(line) > 1 else line * 2)
    ]


def orientation(a, b, c) -> int:
    (ax, ay), (bx, by), (cx, cy) = (map(Fraction, position) for position in (a, b, c))
    cross_product = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    return (cross_product > 0) - (cross_product < 0)


def on_edge(point, edge) -> bool:
    a, b = edge
    in_bbox = all(min(a[i], b[i]) <= point[i] <= max(a[i], b[i]) for i in (0, 1))
    return in_bbox and orientation(a, b, point) == 0


def edges_cross(first, second) -> bool:
    return all(
        orientation(*a, b[0]) * orientation(*a, b[1]) < 0
        for a, b in ((first, second), (second, first))
    )


class Edges:
    """Bounding-box index that prefilters edges so that costly exact arithmetic runs only on candidates."""

    def __init__(self, edges):
        self.edges = edges
        endpoints = np.array(edges, float).reshape(-1, 2, 2)
        self._low = endpoints.min(axis=1)
        self._high = endpoints.max(axis=1)

    def near(self, bbox) -> list:
        mask = ((self._low <= bbox[2:]) & (self._high >= bbox[:2])).all(axis=1)
        return [self.edges[index] for index in np.flatnonzero(mask)]

    def covers(self, point) -> bool:
        inside = False
        for a, b in self.near((*point, np.inf, point[1])):
            if on_edge(point, (a, b)):
                return True
            low, high = sorted((a, b), key=lambda end: end[1])
            inside ^= low[1] <= point[1] < high[1] and orientation(low, high, point) > 0
        return inside

    def touches(self, edge) -> bool:
        return any(
            edges_cross(edge, other)
            or any(on_edge(end, other) for end in edge)
            or any(on_edge(end, edge) for end in other)
            for other in self.near(bounding_box(edge))
        )


def intersects(shape: Shape, area: Edges) -> bool:
    """Return whether a geometry of any type intersects the polygonal area, including its boundary."""
    if any(area.covers(position) for position in shape.positions):
        return True
    if any(
        area.touches(edge) for edge in line_edges(shape.lines) + ring_edges(shape.rings)
    ):
        return True
    parts = [shape.rings] if shape.name == "MULTIPOLYGON" else shape.polygons
    return any(
        part.covers(a)
        for part in map(Edges, map(ring_edges, parts))
        for a, _ in area.near(shape.box)
    )


def planar_area(ring) -> Fraction:
    edges = ring_edges([[tuple(map(Fraction, position)) for position in ring]])
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in edges) / 2


def distances_m(point, targets) -> np.ndarray:
    lon, lat = np.asarray(targets, float).reshape(-1, 2).T
    lon_term = (
        np.cos(np.radians(point[1]))
        * np.cos(np.radians(lat))
        * np.sin(np.radians(lon - point[0]) / 2) ** 2
    )
    return (
        2
        * EARTH_RADIUS_M
        * np.arcsin(
            np.sqrt(
                np.minimum(1, np.sin(np.radians(lat - point[1]) / 2) ** 2 + lon_term)
            )
        )
    )


def length_m(edges) -> float:
    return float(sum(distances_m(a, [b])[0] for a, b in edges))


def ring_area_m2(ring) -> float:
    """Return the ring's spherical area in square metres, using fan triangulation from the first vertex."""
    if len(set(ring)) < 3:
        return 0.0
    lon, lat = np.radians(np.array(ring, np.longdouble)).T
    unit_vectors = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    a = unit_vectors[0]
    b = unit_vectors[1:-1]
    c = unit_vectors[2:]
    spherical_excess = 2 * np.arctan2(
        np.cross(b - a, c - a) @ a, 1 + b @ a + c @ a + (b * c).sum(axis=1)
    )
    return float(abs(spherical_excess.sum()) * EARTH_RADIUS_M**2)


def distances_to_edge(points, a, b) -> np.ndarray:
    offsets = np.asarray(points, float).reshape(-1, 2) - a
    direction = np.subtract(b, a)
    t = (
        np.clip(offsets @ direction / (direction @ direction), 0, 1)
        if direction.any()
        else np.zeros(len(offsets))
    )
    return np.hypot(*(offsets - np.outer(t, direction)).T)
