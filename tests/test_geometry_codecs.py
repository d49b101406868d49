"""Tests for WKB decoding (points in the JVM, shapes in Arrow) and serialization to WKT and GeoJSON."""

import json
import math
import random
import struct
from functools import partial

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from terracut.functions.geometry_text import as_geojson, as_wkt
from terracut.functions.points import with_point_coordinates
from terracut.functions.shapes import with_geometry_paths
from terracut.functions.wkb import GeometryBatch
from terracut.session import create_local_dataframe
from tests.support.awkward_data import INVALID_GEOMETRIES, NAN
from tests.support.compare import to_tuples
from tests.support.geometry import DIMENSION_SUFFIXES, parse, wkb

positions = st.tuples(*[st.floats(allow_nan=False, allow_infinity=False)] * 2)
paths = st.lists(positions, max_size=4)
COORDINATE_STRATEGIES = {
    "POINT": positions,
    "LINESTRING": paths,
    "MULTIPOINT": paths,
    "POLYGON": st.lists(paths, max_size=3),
    "MULTILINESTRING": st.lists(paths, max_size=3),
    "MULTIPOLYGON": st.lists(st.lists(paths, max_size=2), max_size=2),
}
basic_geometries = st.one_of(
    st.builds(
        wkb,
        st.just(geometry_type),
        coordinates,
        st.sampled_from(DIMENSION_SUFFIXES),
        st.sampled_from("<>"),
    )
    for geometry_type, coordinates in COORDINATE_STRATEGIES.items()
)
geometries = st.recursive(
    basic_geometries,
    lambda children: st.lists(children, max_size=3).map(
        partial(wkb, "GEOMETRYCOLLECTION")
    ),
)
truncated_geometries = st.builds(
    lambda value, length: value[: length % len(value)], geometries, st.integers(0)
)


def make_geometry_df(spark, values):
    return create_local_dataframe(
        spark, [(value,) for value in values], "geometry binary"
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.one_of(st.none(), st.binary(max_size=30), geometries, truncated_geometries),
        max_size=8,
    ),
    st.integers(0, 2),
)
def test_batch_decoding_matches_scalar_decoding(values, offset):
    batch = GeometryBatch(pa.array(values, pa.binary())[offset:])
    shapes = [parse(value) for value in values[offset:]]
    assert (batch.kind > 0).tolist() == [shape is not None for shape in shapes]
    expected = sorted(
        position for shape in shapes if shape for position in shape.positions
    )
    assert sorted(map(tuple, batch.positions().tolist())) == expected


def test_wkt_supports_all_geometry_types(spark):
    ring = [(0, 0), (4, 0), (4, 4)]
    members = [wkb("POINT", (1, 2), "Z"), wkb("GEOMETRYCOLLECTION", [], "Z")]
    expected = {
        wkb("POINT", (-75.5, 45)): "POINT (-75.5 45)",
        wkb("POINT", (0.0001, 1e-7), order=">"): "POINT (0.0001 1e-07)",
        wkb("POINT", (1, 2), "ZM"): "POINT ZM (1 2 8.5 8.5)",
        wkb("POINT", (NAN, NAN), "M"): "POINT M EMPTY",
        wkb("LINESTRING", ring): "LINESTRING (0 0, 4 0, 4 4)",
        wkb("POLYGON", []): "POLYGON EMPTY",
        wkb("POLYGON", [ring, ring[:1]]): "POLYGON ((0 0, 4 0, 4 4), (0 0))",
        wkb("MULTIPOINT", [(1, 2), (NAN, NAN)]): "MULTIPOINT (1 2, EMPTY)",
        wkb("MULTILINESTRING", [ring[:2], []]): "MULTILINESTRING ((0 0, 4 0), EMPTY)",
        wkb(
            "MULTIPOLYGON", [[ring], [ring]]
        ): "MULTIPOLYGON (((0 0, 4 0, 4 4)), ((0 0, 4 0, 4 4)))",
        wkb(
            "GEOMETRYCOLLECTION", members, "Z"
        ): "GEOMETRYCOLLECTION Z (POINT Z (1 2 8.5), GEOMETRYCOLLECTION Z EMPTY)",
        None: None,
    }
    assert (
        dict(
            to_tuples(
                make_geometry_df(spark, expected).select("geometry", as_wkt("geometry"))
            )
        )
        == expected
    )


@pytest.fixture(scope="module")
def any_doubles():
    rng = random.Random(3)
    numbers = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(2000)]
    numbers += [
        round(rng.random(), 4) * 10.0**exponent
        for exponent in range(-9, 23)
        for _ in range(9)
    ]
    return [number for number in numbers if not math.isnan(number)] + [
        0.0,
        -0.0,
        5e-324,
        -3e-310,
        math.inf,
        -math.inf,
    ]


def test_wkt_number_formatting_matches_duckdb(spark, any_doubles):
    line = wkb("LINESTRING", [(number, -number) for number in any_doubles])
    expected = duckdb.sql(
        "SELECT st_astext(st_geomfromwkb(?))", params=[line]
    ).fetchall()
    assert (
        to_tuples(make_geometry_df(spark, [line]).select(as_wkt("geometry")))
        == expected
    )


@pytest.mark.parametrize("order", "<>")
def test_point_decoding_is_bit_exact(spark, any_doubles, order):
    points_df = make_geometry_df(
        spark, [wkb("POINT", (number, -number), order=order) for number in any_doubles]
    ).coalesce(1)
    decoded = to_tuples(with_point_coordinates(points_df).select("lon", "lat"))
    assert [(lon.hex(), lat.hex()) for lon, lat in decoded] == [
        (x.hex(), (-x).hex()) for x in any_doubles
    ]


def test_invalid_geometries_have_null_coordinates(spark):
    assert set(
        to_tuples(
            with_point_coordinates(make_geometry_df(spark, INVALID_GEOMETRIES)).select(
                "lon", "lat"
            )
        )
    ) == {(None, None)}


def test_malformed_wkb_raises_unless_null_if_unreadable_is_set(spark):
    # A deliberately truncated WKB point.
    df = make_geometry_df(spark, [bytes.fromhex("0101000000")])
    assert to_tuples(df.select(as_wkt("geometry", null_if_unreadable=True))) == [
        (None,)
    ]
    with pytest.raises(PythonException, match="unreadable geometry"):
        df.select(as_wkt("geometry")).collect()


def test_geojson_keeps_z_and_drops_m(spark):
    collection = wkb("GEOMETRYCOLLECTION", [wkb("MULTIPOINT", [(1, 2), (NAN, NAN)])])
    expected = {
        wkb("POINT", (1, 2), "ZM"): {"type": "Point", "coordinates": [1, 2, 8.5]},
        wkb("LINESTRING", [(1, 2), (3, 4)], "M"): {
            "type": "LineString",
            "coordinates": [[1, 2], [3, 4]],
        },
        wkb("MULTIPOLYGON", [[[(1, 2)], [(3, 4)]]]): {
            "type": "MultiPolygon",
            "coordinates": [[[[1, 2]], [[3, 4]]]],
        },
        collection: {
            "type": "GeometryCollection",
            "geometries": [{"type": "MultiPoint", "coordinates": [[1, 2]]}],
        },
        wkb("POINT", (math.inf, 2)): None,
        **dict.fromkeys(INVALID_GEOMETRIES),
    }
    rendered = to_tuples(
        make_geometry_df(spark, expected).select("geometry", as_geojson("geometry"))
    )
    assert {value: json.loads(text or "null") for value, text in rendered} == expected


def test_rings_are_closed_and_single_vertices_become_degenerate_edges(spark):
    polygon = wkb("POLYGON", [[(0, 0), (1, 0), (1, 1)], [(5, 5)], []])
    shell, single_vertex_ring, empty_ring = (
        with_geometry_paths(make_geometry_df(spark, [polygon])).first().paths
    )
    assert (shell.closed, shell.edges) == (
        False,
        [(0, 0, 1, 0), (1, 0, 1, 1), (1, 1, 0, 0)],
    )
    assert (single_vertex_ring.edges, empty_ring.edges) == ([(5, 5, 5, 5)], [])
