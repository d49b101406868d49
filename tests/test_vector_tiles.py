"""Tests for vector tile export, using a decoder that shares no code with the encoder."""

import math
import struct
from collections import defaultdict
from io import BytesIO
from itertools import pairwise, product

from terracut.model import Region
from terracut.plans.exports.vector_tiles import export_vector_tiles, vector_tiles
from terracut.sources.tables import read_table
from tests.support import brute_force
from tests.support.awkward_data import feature, write_tables
from tests.support.geometry import parse, planar_area, rectangle, wkb

WORLD = Region(-180, -90, 180, 90)
POINT, LINE, POLYGON = 1, 2, 3
MOVE, DRAW, CLOSE = 1, 2, 7


def read_varint(stream):
    byte = stream.read(1)[0]
    return byte if byte < 128 else byte - 128 + 128 * read_varint(stream)


def packed(content):
    stream = BytesIO(content)
    while stream.tell() < len(content):
        yield read_varint(stream)


def message(content):
    stream = BytesIO(content)
    fields = defaultdict(list)
    while stream.tell() < len(content):
        number, wire_type = divmod(read_varint(stream), 8)
        fields[number].append(
            read_varint(stream)
            if wire_type == 0
            else stream.read(8 if wire_type == 1 else read_varint(stream))
        )
    return fields


def signed(number):
    return (number >> 1) ^ -(number & 1)


def decode_paths(geom_type, content):
    """Decode the coordinates of each path and validate the command sequence for the geometry type."""
    varints, commands, paths, x, y = packed(content), [], [], 0, 0
    for count, command in (divmod(number, 8) for number in varints):
        commands.append(command)
        paths += [[]] if command == MOVE else []
        for _ in range(0 if command == CLOSE else count):
            x = x + signed(next(varints))
            y = y + signed(next(varints))
            paths[-1].append((x, y))
    assert commands == [MOVE, DRAW, CLOSE][:geom_type] * len(paths)
    assert all(
        len(path) >= geom_type and all(a != b for a, b in pairwise(path))
        for path in paths
    )
    assert geom_type != POLYGON or planar_area(paths[0]) > 0
    return paths


def features(tile):
    """Yield the layer name, properties, geometry type and paths of each feature in the tile."""
    decoders = {
        1: bytes.decode,
        3: lambda raw: struct.unpack("<d", raw)[0],
        6: signed,
        7: bool,
    }
    for layer in map(message, message(tile)[3]):
        assert (layer[15], layer[5]) == ([2], [4096])
        values = [
            decoders[value_type](raw)
            for value in layer[4]
            for value_type, (raw,) in message(value).items()
        ]
        for feature_msg in map(message, layer[2]):
            tags = list(packed(feature_msg[2][0]))
            properties = {
                layer[3][key_idx].decode(): values[value_idx]
                for key_idx, value_idx in zip(tags[::2], tags[1::2])
            }
            yield layer[1][0].decode(), properties, feature_msg[3][0], decode_paths(
                feature_msg[3][0], feature_msg[4][0]
            )


def build_decoded_tiles(spark, tmp_path, buildings, zoom):
    layer_df = read_table(
        spark, write_tables(tmp_path, buildings=buildings), "buildings"
    ).drop("update_time")
    rows = vector_tiles({"things": layer_df}, range(zoom, zoom + 1), WORLD).collect()
    assert len({(row.tile_x, row.tile_y) for row in rows}) == len(rows)
    return {
        (row.tile_x, row.tile_y): {
            decoded[1]["id"]: decoded for decoded in features(row.tile)
        }
        for row in rows
    }


def test_projection_clipping_and_winding_order_follow_mvt_spec(spark, tmp_path):
    tile_center_lat = math.degrees(math.atan(math.sinh(math.pi / 2)))
    input_features = [
        feature(
            "dot",
            wkb("POINT", (-90, tile_center_lat)),
            height=2.5,
            num_floors=-3,
            provider="é",
        ),
        feature(
            "line", wkb("LINESTRING", [(-90, tile_center_lat), (90, tile_center_lat)])
        ),
        feature(
            "yard",
            wkb(
                "POLYGON",
                [
                    rectangle(-90, -tile_center_lat, 90, tile_center_lat),
                    rectangle(-60, 20, -30, 40),
                ],
            ),
        ),
        feature(
            "speck",
            wkb(
                "POLYGON",
                [
                    rectangle(
                        90, -tile_center_lat, 90.000001, -tile_center_lat + 0.000001
                    )
                ],
            ),
        ),
    ]
    tiles = build_decoded_tiles(spark, tmp_path, input_features, zoom=1)

    north_west = tiles[0, 0]
    properties = {"id": "dot", "height": 2.5, "num_floors": -3, "provider": "é"}
    assert north_west["dot"] == ("things", properties, POINT, [[(2048, 2048)]])
    assert north_west["line"][2:] == (LINE, [[(2048, 2048), (4160, 2048)]])
    assert tiles[1, 0]["line"][2:] == (LINE, [[(-64, 2048), (2048, 2048)]])
    geom_type, (shell, hole) = north_west["yard"][2:]
    assert (
        geom_type == POLYGON
        and planar_area(shell) == (4160 - 2048) ** 2
        and planar_area(hole) < 0
    )
    assert len(tiles[1, 1]["yard"][3]) == 1
    assert tiles[1, 1]["speck"][2:] == (POINT, [[(2048, 2048)]])


def test_dense_tile_encodes_all_features_in_single_row(spark, tmp_path):
    points = [
        feature(f"{number:05}", wkb("POINT", (10, 10))) for number in range(25_000)
    ]
    tiles = build_decoded_tiles(spark, tmp_path, points, zoom=0)
    assert {tile: sorted(features_by_id) for tile, features_by_id in tiles.items()} == {
        (0, 0): [row["id"] for row in points]
    }


def test_large_and_multipart_polygons_appear_in_every_covered_tile(spark, tmp_path):
    def to_tile_coords(lon, lat):
        return (lon + 180) / 360 * 2**14, (
            1 - math.asinh(math.tan(math.radians(lat))) / math.pi
        ) * 2**13

    def compute_tile_coverage(tile, bbox):
        (left, bottom), (right, top), (x, y) = (
            to_tile_coords(*bbox[:2]),
            to_tile_coords(*bbox[2:]),
            tile,
        )
        return max(min(right, x + 1) - max(left, x), 0) * max(
            min(bottom, y + 1) - max(top, y), 0
        )

    shell_bbox = (10, 45, 10.3, 45.3)
    hole_bbox = (10.1, 45.1, 10.2, 45.2)
    input_features = [
        feature(
            "county", wkb("POLYGON", [rectangle(*shell_bbox), rectangle(*hole_bbox)])
        ),
        feature(
            "apart",
            wkb(
                "MULTIPOLYGON",
                [[rectangle(lon, 5, lon + 0.001, 5.001)] for lon in (20, 20.51)],
            ),
        ),
    ]
    tiles = build_decoded_tiles(spark, tmp_path, input_features, zoom=14)

    assert [
        features_by_id["apart"][2]
        for features_by_id in tiles.values()
        if "apart" in features_by_id
    ] == [POLYGON] * 2
    left, top = map(int, to_tile_coords(10, 45.3))
    for tile in product(range(left - 1, left + 16), range(top - 1, top + 22)):
        geom_type, rings = tiles[tile]["county"][2:] if tile in tiles else (POLYGON, [])
        clipped_rings = (
            [tuple(min(max(coord, 0), 4096) for coord in vertex) for vertex in ring]
            for ring in rings
        )
        assert geom_type == POLYGON
        assert (
            abs(
                sum(map(planar_area, clipped_rings)) / 4096**2
                - compute_tile_coverage(tile, shell_bbox)
                + compute_tile_coverage(tile, hole_bbox)
            )
            < 0.001
        )


def test_region_features_appear_in_expected_tiles_at_every_zoom(spark, data_dir):
    exported = set()
    for row in export_vector_tiles(spark, data_dir).collect():
        decoded = list(features(row.tile))
        assert len(decoded) == row.feature_count
        for layer, properties, _, paths in decoded:
            assert all(
                -64 <= coord <= 4160
                for path in paths
                for position in path
                for coord in position
            )
            exported.add((layer, properties["id"], row.zoom, row.tile_x, row.tile_y))

    for layer in ("places", "buildings", "boundaries"):
        for row in filter(
            brute_force.in_region, brute_force.read_unique_rows(data_dir, layer)
        ):
            geometry = parse(row["geometry"])
            if (
                geometry
                and geometry.positions
                and brute_force.overlaps(geometry.positions[0] * 2, brute_force.REGION)
            ):
                lon, lat = geometry.positions[0]
                x, y = (lon + 180) / 360, (
                    1 - math.asinh(math.tan(math.radians(lat))) / math.pi
                ) / 2
                assert {
                    (layer, row["id"], zoom, int(x * 2**zoom), int(y * 2**zoom))
                    for zoom in range(10, 15)
                } <= exported
