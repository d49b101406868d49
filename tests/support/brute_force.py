"""Brute-force, single-machine reference implementations of the spatial queries."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq

from tests.support import geometry as geo

THEMES = {"places": "places", "buildings": "buildings", "admins": "boundaries"}
REGION = (-141.0, 41.7, -52.6, 83.1)


@cache
def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def read_unique_rows(folder: str, table: str) -> list[dict]:
    return [
        row
        for _, row in sorted({row["id"]: row for row in rows(folder, table)}.items())
    ]


def get_bbox(row: dict) -> tuple | None:
    bbox = tuple(
        (row["bbox"] or {}).get(field) for field in ("xmin", "ymin", "xmax", "ymax")
    )
    return None if any(bound is None or math.isnan(bound) for bound in bbox) else bbox


def overlaps(bbox: tuple | None, region) -> bool:
    return bool(
        bbox
        and bbox[0] < region[2]
        and bbox[2] > region[0]
        and bbox[1] < region[3]
        and bbox[3] > region[1]
    )


def in_region(row: dict) -> bool:
    return overlaps(get_bbox(row), np.float32(REGION).tolist())


def primary(row: dict, column: str) -> str | None:
    return (row[column] or {}).get("primary")


def plausible(height: float | None) -> bool:
    return height is not None and 0 < height <= 1000


def read_place_points(folder: str) -> tuple[list[dict], np.ndarray]:
    shapes = (
        (row, geo.parse(row["geometry"])) for row in read_unique_rows(folder, "places")
    )
    places = [
        (row, shape.points[0])
        for row, shape in shapes
        if shape and shape.name == "POINT" and shape.points
    ]
    places = [
        (row, (lon, lat))
        for row, (lon, lat) in places
        if abs(lon) <= 180 and abs(lat) <= 90
    ]
    return [row for row, _ in places], np.array([point for _, point in places]).reshape(
        -1, 2
    )


def centre(row: dict) -> tuple | None:
    bbox = get_bbox(row)
    if bbox and -180 <= bbox[0] <= bbox[2] <= 180 and -90 <= bbox[1] <= bbox[3] <= 90:
        return (bbox[0] + bbox[2]) / 2, (bbox[1] + bbox[3]) / 2
    return None


def read_building_centres(folder: str) -> tuple[list[dict], np.ndarray]:
    buildings = [row for row in read_unique_rows(folder, "buildings") if centre(row)]
    return buildings, np.array([centre(row) for row in buildings]).reshape(-1, 2)


def parse_shapes(table: list[dict], geometry_type: str) -> list[tuple[dict, geo.Shape]]:
    shapes = (
        (row, geo.parse_shape_of_type(row["geometry"], geometry_type)) for row in table
    )
    return [(row, shape) for row, shape in shapes if shape and shape.positions]


def indices_in_bbox(points: np.ndarray, bbox, margin: float = 0) -> np.ndarray:
    x, y = points.T
    west, south, east, north = np.add(bbox, [-margin, -margin, margin, margin])
    return np.flatnonzero((x >= west) & (x <= east) & (y >= south) & (y <= north))


def find_covering_polygons(
    points: np.ndarray, polygons: list[dict]
) -> dict[int, list[dict]]:
    polygons_by_point = defaultdict(list)
    for row, shape in parse_shapes(polygons, "POLYGON"):
        if len(candidates := indices_in_bbox(points, shape.box)):
            edge_index = geo.Edges(geo.ring_edges(shape.rings))
            for index in candidates:
                if edge_index.covers(points[index].tolist()):
                    polygons_by_point[index].append(row)
    return polygons_by_point


def find_connected_components(nodes, edges) -> list[list]:
    """Return the connected components of an undirected graph, each as a sorted list of nodes."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += neighbours[node] & unvisited
            unvisited -= neighbours[node]
        components.append(sorted(component))
    return components


def validate_features(folder):
    for theme, table in THEMES.items():
        for row in rows(folder, table):
            shape, bbox = geo.parse(row["geometry"]), get_bbox(row)
            if row["geometry"] is None:
                status = "no_geometry"
            elif not shape:
                status = "unreadable"
            elif not shape.positions:
                status = "empty"
            elif not all(abs(x) <= 180 and abs(y) <= 90 for x, y in shape.positions):
                status = "off_globe"
            elif not bbox:
                status = "no_box"
            elif bbox[0] > bbox[2] or bbox[1] > bbox[3]:
                status = "inverted_box"
            elif any(
                max(bbox[0] - x, x - bbox[2], bbox[1] - y, y - bbox[3]) > 0.0001
                for x, y in shape.positions
            ):
                status = "stale_box"
            else:
                status = "ok"
            yield theme, row["id"], status


def repair_boxes(folder):
    for theme, table in THEMES.items():
        for row in read_unique_rows(folder, table):
            shape = geo.parse(row["geometry"])
            bbox = shape.box if shape and shape.positions else None
            yield theme, row["id"], *(bbox or [None] * 4), in_region(row), overlaps(
                bbox, REGION
            )


def geometry_summary(folder):
    for theme, table in THEMES.items():
        by_type = defaultdict(list)
        for row in rows(folder, table):
            shape = geo.parse(row["geometry"])
            fallback = "MISSING" if row["geometry"] is None else "UNREADABLE"
            by_type[f"{shape.name} {shape.mark}".strip() if shape else fallback].append(
                shape.positions if shape else []
            )
        for geometry_type, geometries in by_type.items():
            positions = [position for geometry in geometries for position in geometry]
            yield theme, geometry_type, len(geometries), len(
                positions
            ), *geo.bounding_box(positions)


def ring_faults(shape: geo.Shape) -> tuple[bool, ...]:
    index = geo.Edges(geo.ring_edges(shape.rings))
    return (
        any(ring[:1] != ring[-1:] for ring in shape.rings),
        any(len(set(ring)) < 3 for ring in shape.rings),
        any(
            geo.edges_cross(a, b)
            for a in index.edges
            for b in index.near(geo.bounding_box(a))
            if not set(a) & set(b)
        ),
        any(
            not all(map(geo.Edges(geo.ring_edges(polygon[:1])).covers, hole))
            for polygon in shape.polygons
            for hole in polygon[1:]
        ),
    )


def check_footprints(folder):
    for row in read_unique_rows(folder, "buildings"):
        shape = geo.parse_shape_of_type(row["geometry"], "POLYGON")
        if shape and any(error_flags := ring_faults(shape)):
            yield row["id"], *error_flags


def measure_footprints(folder):
    for row in read_unique_rows(folder, "buildings"):
        shape = geo.parse_shape_of_type(row["geometry"], "POLYGON")
        if not shape or not shape.positions:
            yield row["id"], None, None, None
            continue
        ring_areas = [list(map(geo.ring_area_m2, rings)) for rings in shape.polygons]
        area = sum(sum(areas[:1]) - sum(areas[1:]) for areas in ring_areas)
        floor_area = (
            area * row["num_floors"] if 1 <= (row["num_floors"] or 0) <= 200 else None
        )
        yield row["id"], area, geo.length_m(geo.ring_edges(shape.rings)), floor_area


def boundary_length_by_level(folder):
    lengths = defaultdict(list)
    for row in filter(in_region, read_unique_rows(folder, "boundaries")):
        shape = geo.parse_shape_of_type(row["geometry"], "LINESTRING")
        lengths[row["admin_level"], row["maritime"]].append(
            geo.length_m(geo.line_edges(shape.lines)) if shape else 0
        )
    return [
        (*key, len(lengths_m), sum(lengths_m) / 1000)
        for key, lengths_m in lengths.items()
    ]


def _clip_segment(a, b):
    t_min, t_max = Fraction(0), Fraction(1)
    for axis in (0, 1):
        origin = Fraction(a[axis])
        delta = Fraction(b[axis]) - Fraction(a[axis])
        low = Fraction(REGION[axis])
        high = Fraction(REGION[axis + 2])
        if delta:
            t_enter, t_exit = sorted([(low - origin) / delta, (high - origin) / delta])
            t_min, t_max = max(t_min, t_enter), min(t_max, t_exit)
        elif not low <= origin <= high:
            return None
    if t_min >= t_max or a == b:
        return None
    return [
        tuple(float(Fraction(p) * (1 - t) + Fraction(q) * t) for p, q in zip(a, b))
        for t in (t_min, t_max)
    ]


def clip_boundaries(folder):
    for row, shape in parse_shapes(
        read_unique_rows(folder, "boundaries"), "LINESTRING"
    ):
        edges = geo.line_edges(shape.lines)
        if clipped_edges := list(
            filter(None, (_clip_segment(*edge) for edge in edges))
        ):
            lengths = (
                sum(math.dist(*edge) for edge in edge_list)
                for edge_list in (edges, clipped_edges)
            )
            yield row["id"], *lengths, *geo.bounding_box(
                [endpoint for edge in clipped_edges for endpoint in edge]
            )


def _simplify_line(line: list) -> list:
    if len(line) < 3:
        return line
    distances = geo.distances_to_edge(line[1:-1], line[0], line[-1])
    if distances.max() <= 0.001:
        return [line[0], line[-1]]
    split_index = distances.argmax() + 1
    return (
        _simplify_line(line[: split_index + 1]) + _simplify_line(line[split_index:])[1:]
    )


def simplify_boundaries(folder):
    for row, shape in parse_shapes(
        read_unique_rows(folder, "boundaries"), "LINESTRING"
    ):
        lines = [_simplify_line(line) for line in shape.lines]
        length = sum(math.dist(*edge) for line in lines for edge in pairwise(line))
        yield row["id"], len(shape.positions), sum(map(len, lines)), float(length)


def extract_by_country(folder):
    areas = parse_shapes(
        [row for row in rows(folder, "admin_areas") if row["country_code"] == "XA"],
        "POLYGON",
    )
    edge_indexes = [geo.Edges(geo.ring_edges(shape.rings)) for _, shape in areas]
    for theme, table in THEMES.items():
        for row in rows(folder, table):
            shape = geo.parse(row["geometry"])
            if (
                shape
                and shape.positions
                and any(
                    geo.intersects(shape, edge_index) for edge_index in edge_indexes
                )
            ):
                yield theme, row["id"]


def overlapping_footprints(folder):
    footprints = parse_shapes(read_unique_rows(folder, "buildings"), "POLYGON")
    west, south, east, north = (
        np.array([shape.box for _, shape in footprints]).reshape(-1, 4).T.copy()
    )
    for i, (row, shape) in enumerate(footprints):
        bbox_intersects = (
            (west <= east[i])
            & (east >= west[i])
            & (south <= north[i])
            & (north >= south[i])
        )
        for other, other_shape in (
            footprints[j] for j in np.flatnonzero(bbox_intersects) if j > i
        ):
            if geo.intersects(other_shape, geo.Edges(geo.ring_edges(shape.rings))):
                yield row["id"], other["id"], row["provider"] is not None and row[
                    "provider"
                ] == other["provider"]


def places_in_buildings(folder):
    places, points = read_place_points(folder)
    buildings_by_place = find_covering_polygons(
        points, read_unique_rows(folder, "buildings")
    )
    for index, place in enumerate(places):
        for building in buildings_by_place[index] or [{}]:
            yield place["id"], building.get("id"), primary(
                place, "categories"
            ), building.get("class")


def locate_places(folder):
    places, points = read_place_points(folder)
    areas_by_place = find_covering_polygons(points, rows(folder, "admin_areas"))
    for index, place in enumerate(places):
        areas = areas_by_place[index]
        most_specific = min(
            areas,
            key=lambda a: (
                a["admin_level"] is None,
                -(a["admin_level"] or 0),
                a["area_id"],
            ),
            default={},
        )
        country = min(
            (
                area["country_code"]
                for area in areas
                if area["country_code"] is not None
            ),
            default=None,
        )
        yield place["id"], len(areas), *map(
            most_specific.get, ("area_id", "area_name", "admin_level")
        ), country


def area_building_stats(folder):
    buildings, points = read_building_centres(folder)
    heights = defaultdict(list)
    for index, areas in find_covering_polygons(
        points, rows(folder, "admin_areas")
    ).items():
        for area in areas:
            heights[area["area_id"]].append(buildings[index]["height"])
    for area in rows(folder, "admin_areas"):
        valid_heights = list(filter(plausible, heights[area["area_id"]]))
        mean = sum(valid_heights) / len(valid_heights) if valid_heights else None
        yield area["area_id"], area["admin_level"], len(
            heights[area["area_id"]]
        ), mean, max(valid_heights, default=None)


def nearest_places(folder):
    places, points = read_place_points(folder)
    by_category = defaultdict(list)
    for index, place in enumerate(places):
        by_category[primary(place, "categories")].append(index)
    by_category.pop(None, None)
    for indices in map(np.array, by_category.values()):
        for index in indices:
            distances = geo.distances_m(points[index], points[indices])
            is_neighbour = (distances <= 2000) & (indices != index)
            for rank, (distance, other) in enumerate(
                sorted(zip(distances[is_neighbour], indices[is_neighbour]))[:3], 1
            ):
                yield places[index]["id"], rank, places[other]["id"], float(distance)


def nearest_pharmacy(folder):
    places, points = read_place_points(folder)
    pharmacies = np.flatnonzero(
        [primary(place, "categories") == "pharmacy" for place in places]
    )
    for building, point in zip(*read_building_centres(folder)):
        if len(distances := geo.distances_m(point, points[pharmacies])):
            yield building["id"], places[pharmacies[distances.argmin()]]["id"], float(
                distances.min()
            )
        else:
            yield building["id"], None, None


def find_neighbours(point, points: np.ndarray, radius_m: float) -> list[int]:
    candidates = np.flatnonzero(np.abs(points[:, 1] - point[1]) <= radius_m / 100_000)
    return candidates[geo.distances_m(point, points[candidates]) <= radius_m].tolist()


def places_around_buildings(folder):
    places, points = read_place_points(folder)
    for building, point in zip(*read_building_centres(folder)):
        neighbours = find_neighbours(point, points, 250)
        yield building["id"], len(neighbours), len(
            {primary(places[i], "categories") for i in neighbours} - {None}
        )


def places_near_boundaries(folder):
    places, points = read_place_points(folder)
    for row, shape in parse_shapes(
        read_unique_rows(folder, "boundaries"), "LINESTRING"
    ):
        candidates = indices_in_bbox(points, shape.box, margin=0.002)
        distances = np.min(
            [
                geo.distances_to_edge(points[candidates], *edge)
                for edge in geo.line_edges(shape.lines)
            ],
            axis=0,
        )
        for index, distance in zip(candidates, distances.tolist()):
            if distance <= 0.001:
                yield places[index]["id"], row["id"], row["admin_level"], distance * (
                    distance >= 1e-9
                )


def name_key(place: dict) -> str:
    return " ".join(
        unicodedata.normalize("NFC", primary(place, "names") or "").lower().split()
    )


def duplicate_place_groups(folder):
    places, points = read_place_points(folder)
    keys = list(map(name_key, places))
    edges = [
        (a, b)
        for a, key in enumerate(keys)
        if key
        for b in find_neighbours(points[a], points, 50)
        if keys[b] == key
    ]

    def get_confidence(index):
        confidence = places[index]["confidence"]
        return confidence if confidence is not None and 0 <= confidence <= 1 else -1

    for group in find_connected_components(range(len(places)), edges):
        for index in group if len(group) > 1 else []:
            yield places[index]["id"], places[group[0]]["id"], len(group), index == max(
                group, key=get_confidence
            )


def place_density_clusters(folder):
    places, points = read_place_points(folder)
    neighbours = [find_neighbours(point, points, 100) for point in points]
    core = {
        index
        for index, neighbourhood in enumerate(neighbours)
        if len(neighbourhood) >= 5
    }
    edges = ((a, b) for a in core for b in neighbours[a] if b in core)
    cluster_ids = {
        index: places[group[0]]["id"]
        for group in find_connected_components(core, edges)
        for index in group
    }
    for index, place in enumerate(places):
        cluster_id = min(
            (cluster_ids[other] for other in neighbours[index] if other in core),
            default=None,
        )
        yield place["id"], (
            "core" if index in core else "border" if cluster_id else "noise"
        ), cluster_id


def built_up_areas(folder):
    counts = Counter(
        (math.floor(1000 * lon), math.floor(1000 * lat))
        for lon, lat in read_building_centres(folder)[1]
    )
    dense_cells = {cell for cell, count in counts.items() if count >= 3}
    offsets = list(product((-1, 0, 1), repeat=2))
    for cells in find_connected_components(
        dense_cells,
        (((x, y), (x + dx, y + dy)) for x, y in dense_cells for dx, dy in offsets),
    ):
        yield *cells[0], len(cells), sum(counts[cell] for cell in cells)


def boundary_networks(folder):
    lines = parse_shapes(read_unique_rows(folder, "boundaries"), "LINESTRING")
    endpoints = {
        row["id"]: [line[i] for line in shape.lines if line for i in (0, -1)]
        for row, shape in lines
    }
    ids_by_endpoint = defaultdict(list)
    for boundary, positions in endpoints.items():
        for position in positions:
            ids_by_endpoint[position].append(boundary)
    for network in find_connected_components(
        endpoints, (edge for ids in ids_by_endpoint.values() for edge in pairwise(ids))
    ):
        yield network[0], len(network), sum(
            len(ids_by_endpoint[end]) == 1
            for boundary in network
            for end in endpoints[boundary]
        )


SOLUTIONS = {
    solution.__name__: solution
    for solution in (
        area_building_stats,
        boundary_length_by_level,
        boundary_networks,
        built_up_areas,
        check_footprints,
        clip_boundaries,
        duplicate_place_groups,
        extract_by_country,
        geometry_summary,
        locate_places,
        measure_footprints,
        nearest_pharmacy,
        nearest_places,
        overlapping_footprints,
        place_density_clusters,
        places_around_buildings,
        places_in_buildings,
        places_near_boundaries,
        repair_boxes,
        simplify_boundaries,
        validate_features,
    )
}
