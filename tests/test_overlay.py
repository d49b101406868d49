"""Check that repaired and dissolved footprints are valid and cover the same area as their sources."""

import random
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from terracut.functions.geometry_text import as_wkt
from terracut.functions.rings import cut_batch
from terracut.functions.shapes import EDGE_FIELDS
from terracut.operators.piles import merge_stacked_polygons
from terracut.plans.quality.footprints import (
    repair_footprints,
    find_invalid_polygons,
    with_valid_footprints,
)
from terracut.plans.spatial.blocks import dissolve_footprints, dissolve_into_blocks
from terracut.session import create_local_dataframe
from terracut.sources.tables import read_table
from tests.support import brute_force
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.geometry import (
    Edges,
    bounding_box,
    parse,
    planar_area,
    rectangle,
    ring_edges,
    wkb,
)


def make_footprints_df(spark, **rings_by_id):
    rows = [
        (footprint_id, wkb("POLYGON", rings))
        for footprint_id, rings in rings_by_id.items()
    ]
    return create_local_dataframe(spark, rows, "id string, geometry binary")


def ring_areas(geometry):
    return geometry and sorted(
        [planar_area(ring) for ring in polygon] for polygon in parse(geometry).polygons
    )


def assert_valid_union(geometries, sources):
    """Assert valid rings, counterclockwise shells, clockwise holes, and the same coverage as `sources` at random points."""
    shapes = [parse(geometry) for geometry in geometries if geometry]
    for shape in shapes:
        assert not any(brute_force.ring_faults(shape))
        assert all(
            (planar_area(ring) > 0) == (ring is rings[0])
            for rings in shape.polygons
            for ring in rings
        )
    rng = random.Random(1)
    source_indexes, union_indexes = (
        [Edges(ring_edges(shape.rings)) for shape in group]
        for group in (sources, shapes)
    )
    for west, south, east, north in [
        bounding_box(ring) for source in sources for ring in source.rings if ring
    ] * 6:
        point = rng.uniform(west - 1e-6, east + 1e-6), rng.uniform(
            south - 1e-6, north + 1e-6
        )
        assert any(index.covers(point) for index in source_indexes) == any(
            index.covers(point) for index in union_indexes
        )


def test_detects_crossing_between_last_and_first_edges_of_consecutive_rings(spark):
    crossing_rings_df = make_footprints_df(
        spark, a=[rectangle(0, 0, 4, 4), [(1, 1), (-1, 2), (0, 3), (1, 1)]]
    )
    assert find_invalid_polygons(crossing_rings_df).drop("geometry").collect() == [
        ("a", False, False, True, True)
    ]


def test_repairs_each_type_of_invalid_polygon(spark):
    square = rectangle(0, 0, 4, 4)
    footprints_df = make_footprints_df(
        spark,
        sound=[square[::-1]],
        unclosed=[square[:-1]],
        bow_tie=[[(0, 0), (4, 4), (4, 0), (0, 4), (0, 0)]],
        flat=[[(0, 0), (1, 1), (0, 0)]],
        stray_hole=[square, rectangle(1, 1, 2, 2), rectangle(7, 7, 9, 9)],
        spike=[[(0, 0), (4, 0), (9, 0), (4, 0), (4, 4), (0, 4)]],
        hole_at_corner=[square[:-1], [(0, 0), (2, 1), (1, 2)]],
    )
    assert {
        row.id: (row.repair, ring_areas(row.geometry))
        for row in with_valid_footprints(footprints_df).collect()
    } == {
        "sound": ("unchanged", [[-16]]),
        "unclosed": ("rebuilt", [[16]]),
        "bow_tie": ("rebuilt", [[4], [4]]),
        "flat": ("collapsed", None),
        "stray_hole": ("rebuilt", [[4], [16, -1]]),
        "spike": ("rebuilt", [[16]]),
        "hole_at_corner": ("rebuilt", [[16, -1.5]]),
    }


def test_dissolve_removes_shared_edges_and_turns_enclosed_areas_into_holes(spark):
    buildings_df = make_footprints_df(
        spark,
        a=[rectangle(0, 0, 3, 1)],
        b=[rectangle(0, 2, 3, 3)[::-1]],
        c=[rectangle(0, 1, 1, 2)],
        d=[rectangle(2, 0, 3, 3)],
        twin_of_d=[rectangle(2, 0, 3, 3)],
        corner=[rectangle(3, 3, 4, 4)],
        in_yard=[rectangle(1.25, 1.25, 1.75, 1.75)],
    )
    blocks = {
        row.block_id: (row.building_count, ring_areas(row.geometry))
        for row in dissolve_into_blocks(buildings_df).collect()
    }
    assert blocks == {"a": (6, [[1], [9, -1]]), "in_yard": (1, [[0.25]])}


def test_repair_preserves_covered_area(spark, data_dir, tmp_path):
    report_df = repair_footprints(spark, data_dir, output=tmp_path)
    written_df = spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    assert_same_rows(
        report_df,
        to_tuples(
            written_df.select(
                "id", "repair", as_wkt("geometry", null_if_unreadable=True)
            )
        ),
    )
    repaired_by_id = {row.id: row for row in written_df.collect()}
    invalid_ids = {row[0] for row in brute_force.check_footprints(data_dir)}
    for building in brute_force.read_unique_rows(data_dir, "buildings"):
        row = repaired_by_id.pop(building["id"])
        if row.id in invalid_ids:
            assert row.repair == ("rebuilt" if row.geometry else "collapsed")
            assert_valid_union([row.geometry], [parse(building["geometry"])])
        else:
            assert (row.repair, row.geometry) == ("unchanged", building["geometry"])
    assert not repaired_by_id


def assert_blocks_match_sources(data_dir, rows):
    polygons = brute_force.parse_shapes(
        brute_force.read_unique_rows(data_dir, "buildings"), "POLYGON"
    )
    sources = {row["id"]: row["geometry"] for row, _ in polygons}
    blocks = brute_force.find_connected_components(
        sources, (pair[:2] for pair in brute_force.overlapping_footprints(data_dir))
    )
    geometries_by_block = defaultdict(list)
    building_counts = Counter()
    for row in rows:
        geometries_by_block[row.block_id].append(row.geometry)
        building_counts[row.block_id] += row.building_count
    assert building_counts == {block[0]: len(block) for block in blocks}
    for block in blocks:
        distinct_geometries = list({sources[building_id] for building_id in block})
        if len(distinct_geometries) == 1 and not any(
            brute_force.ring_faults(parse(distinct_geometries[0]))
        ):
            assert geometries_by_block[block[0]] == distinct_geometries
        else:
            assert_valid_union(
                geometries_by_block[block[0]], list(map(parse, distinct_geometries))
            )


def test_dissolve_preserves_covered_area(spark, data_dir):
    blocks_df = dissolve_into_blocks(read_table(spark, data_dir, "buildings"))
    rows = blocks_df.withColumn("text", as_wkt("geometry")).collect()
    assert len({row.block_id for row in rows}) == len(rows)
    assert_blocks_match_sources(data_dir, rows)
    wkt_rows = [(row.block_id, row.building_count, row.text) for row in rows]
    assert_same_rows(dissolve_footprints(spark, data_dir), wkt_rows)


def test_large_block_dissolves_into_single_polygon(spark):
    chain_df = make_footprints_df(
        spark,
        **{
            f"b{n:04}": [rectangle(n / 64, 0, (n + 1.5) / 64, 1 / 64)]
            for n in range(5001)
        },
    )
    (block,) = dissolve_into_blocks(chain_df).collect()
    assert (block.block_id, block.building_count, ring_areas(block.geometry)) == (
        "b0000",
        5001,
        [[5001.5 / 64**2]],
    )


RINGS = st.lists(
    st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=1, max_size=7
)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.tuples(RINGS, RINGS), min_size=1, max_size=3),
    st.sampled_from([(0, 1), (0, 0.1), (-80.3, 1e-5)]),
)
def test_floating_point_edge_splitting_matches_exact_arithmetic(
    ring_pairs, offset_and_scale
):
    def to_edges(ring):
        vertices = [
            tuple(
                offset_and_scale[0] + offset_and_scale[1] * float(value)
                for value in vertex
            )
            for vertex in ring
        ]
        return [
            (*start, *end) for start, end in zip(vertices, vertices[1:] + vertices[:1])
        ]

    def force_exact_arithmetic(edges, _):
        return (np.ones(len(edges), bool),) * 4

    edge_list_type = pa.list_(pa.struct(dict.fromkeys(EDGE_FIELDS, pa.float64())))
    edge_arrays = [
        pa.array(map(to_edges, rings), edge_list_type)
        for rings in zip(*ring_pairs, (ring_pairs[0][0],) * 2)
    ]
    with mock.patch("terracut.functions.rings._screen", force_exact_arithmetic):
        exact_result = cut_batch(*edge_arrays)
    assert cut_batch(*edge_arrays).to_pylist() == exact_result.to_pylist()


def test_stacked_polygons_are_merged_before_pair_generation(spark):
    rng = random.Random(4)
    vertices = [(0, 0), (9, 1), (8, 4), (4, 3), (3, 9), (-1, 8)]
    rings = [
        [(x + rng.random(), y + rng.random()) for x, y in vertices] for _ in range(300)
    ]
    stacked_df = make_footprints_df(
        spark,
        **{f"t{number:03}": [ring + ring[:1]] for number, ring in enumerate(rings)},
    )

    assert (
        merge_stacked_polygons(
            stacked_df.withColumn("weight", lit(1)), "weight"
        ).count()
        <= 30
    )
    (block,) = dissolve_into_blocks(stacked_df).collect()
    assert (block.block_id, block.building_count) == ("t000", 300)
    assert_valid_union(
        [block.geometry], [parse(row.geometry) for row in stacked_df.collect()]
    )
