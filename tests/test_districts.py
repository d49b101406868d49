"""Grid joins that are shuffled by district because their inputs are too large to broadcast."""

import math
from itertools import combinations, product

import pytest
from terracut.operators.joins import MAX_BROADCAST_SETTING
from terracut.plans.spatial.blocks import (
    find_intersecting_footprints,
    dissolve_into_blocks,
)
from terracut.plans.spatial.containment import join_to_buildings
from terracut.session import session_settings, create_local_dataframe
from tests.support.compare import assert_same_rows, get_executed_plan
from tests.support.geometry import rectangle, wkb
from tests.support.metrics import metric_values

BUILDINGS_SCHEMA = "id string, provider string, geometry binary"

# Width of the grid cells used to index houses. A district is 8 x 8 cells.
CELL_SIZE = 1 / 512


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with session_settings(
        spark,
        {MAX_BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


def square_wkb(x, y, half_width):
    return wkb(
        "POLYGON",
        [rectangle(x - half_width, y - half_width, x + half_width, y + half_width)],
    )


def make_houses():
    """Return houses in a single district, each centred on a corner shared by four cells."""
    return [
        (f"{x}{y}", "county", square_wkb(x * CELL_SIZE, y * CELL_SIZE, CELL_SIZE / 8))
        for x, y in product(range(1, 8), repeat=2)
    ]


def make_edge_case_buildings():
    """Return synthetic buildings where four districts meet, including nulls, duplicates and deliberately corrupted WKB."""
    return [
        ("house", "city", square_wkb(0, 0, CELL_SIZE / 8)),
        ("house", "city", square_wkb(0, 0, CELL_SIZE / 8)),
        ("annex", "city", square_wkb(-CELL_SIZE / 4, 0, CELL_SIZE / 8)),
        ("dot", None, square_wkb(0, 0, 0)),
        ("estate", None, square_wkb(0, 0, 1)),
        ("far", None, wkb("POLYGON", [rectangle(1e50, 0, 1e50, CELL_SIZE / 8)])),
        ("far dot", None, square_wkb(1e50, 0, 0)),
        ("missing", "city", None),
        ("empty", "city", wkb("POLYGON", [])),
        ("cut short", "city", square_wkb(0, 0, CELL_SIZE)[:-3]),
    ]


def test_footprint_is_shuffled_once_for_all_cells_and_levels(spark):
    rows = [
        *make_houses(),
        ("hall", "city", square_wkb(2.5 * CELL_SIZE, 2.5 * CELL_SIZE, CELL_SIZE)),
    ]
    pairs_df = find_intersecting_footprints(
        create_local_dataframe(spark, rows, BUILDINGS_SCHEMA)
    )
    assert sum(metric_values(pairs_df, "Exchange", "shuffleRecordsWritten")) == len(
        rows
    )
    assert_same_rows(
        pairs_df, [(house_id, "hall", False) for house_id in ("22", "23", "32", "33")]
    )


def test_edge_case_footprints_are_paired_once_across_districts(spark):
    rows = [
        *make_edge_case_buildings(),
        (None, "city", square_wkb(0.5, 0.5, CELL_SIZE / 8)),
    ]
    estate_pairs = [
        ("annex", "estate"),
        ("dot", "estate"),
        ("estate", "house"),
        ("estate", "estate"),
    ]
    provider_mismatches = [
        (*pair, False) for pair in [*estate_pairs, ("dot", "house"), ("far", "far dot")]
    ]
    assert_same_rows(
        find_intersecting_footprints(
            create_local_dataframe(spark, rows, BUILDINGS_SCHEMA)
        ),
        [("annex", "house", True), *provider_mismatches],
    )
    assert_same_rows(
        find_intersecting_footprints(
            create_local_dataframe(spark, [], BUILDINGS_SCHEMA)
        ),
        [],
    )


@pytest.mark.parametrize(
    "limit, value", [("SALT_LOT_ROWS", 5), ("MAX_DISTRICT_BYTES", 2000)]
)
def test_skewed_district_is_joined_by_cell(spark, monkeypatch, limit, value):
    monkeypatch.setattr(f"terracut.operators.districts.{limit}", value)
    stacked_rows = [
        (f"pile {n}", None, square_wkb(CELL_SIZE / 4, CELL_SIZE / 2, CELL_SIZE / 8))
        for n in range(8)
    ]
    adjacent_rows = [
        ("bridge", None, square_wkb(0, CELL_SIZE / 2, CELL_SIZE / 8)),
        ("quiet", None, square_wkb(-CELL_SIZE / 4, CELL_SIZE / 2, CELL_SIZE / 8)),
    ]
    pairs_df = find_intersecting_footprints(
        create_local_dataframe(spark, stacked_rows + adjacent_rows, BUILDINGS_SCHEMA)
    )

    skewed_pairs = list(
        combinations(
            ["bridge", *(building_id for building_id, _, _ in stacked_rows)], 2
        )
    )
    assert (
        metric_values(pairs_df, "SortMergeJoin", "numOutputRows").count(
            len(skewed_pairs)
        )
        == 1
    )
    assert "_salt" in get_executed_plan(pairs_df).split("Initial Plan")[0]
    assert sorted(map(tuple, pairs_df.collect())) == sorted(
        (*pair, False) for pair in [*skewed_pairs, ("bridge", "quiet")]
    )


def test_blocks_are_dissolved_across_districts(spark):
    blocks_df = dissolve_into_blocks(
        create_local_dataframe(spark, make_edge_case_buildings()[:3], BUILDINGS_SCHEMA)
    )
    assert_same_rows(blocks_df.select("block_id", "building_count"), [("annex", 2)])


@pytest.mark.parametrize("crowded", [False, True])
def test_edge_case_places_are_joined_once_across_districts(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr("terracut.operators.districts.MAX_DISTRICT_BYTES", 2000)
    circle = [
        (5 + CELL_SIZE * math.cos(step / 10), 5 + CELL_SIZE * math.sin(step / 10))
        for step in range(63)
    ]
    arena_wkb = wkb(
        "POLYGON", [circle, rectangle(5, 5, 5 + CELL_SIZE / 2, 5 + CELL_SIZE / 2)]
    )
    buildings = [
        *make_edge_case_buildings(),
        (None, "city", square_wkb(3, 3, CELL_SIZE / 8)),
        ("arena", None, arena_wkb),
    ]
    positions = {
        "middle": (0, 0),
        "wall": (-CELL_SIZE / 8, -CELL_SIZE / 8),
        "open air": (9, 9),
        "off the globe": (200, 0),
    }
    positions |= {
        "stand": (5 - CELL_SIZE / 2, 5),
        "pitch": (5 + CELL_SIZE / 4, 5 + CELL_SIZE / 4),
        None: (3, 3),
    }
    places = [
        (place_id, None, wkb("POINT", position))
        for place_id, position in positions.items()
    ]
    places += [
        places[0],
        ("next door", {"primary": "cafe"}, wkb("POINT", (3, 3))),
        ("nowhere", None, None),
    ]

    joined_df = join_to_buildings(
        create_local_dataframe(
            spark,
            places,
            "id string, categories struct<primary: string>, geometry binary",
        ),
        create_local_dataframe(spark, buildings, BUILDINGS_SCHEMA).withColumnRenamed(
            "provider", "class"
        ),
    )
    class_by_id = {
        building_id: building_class for building_id, building_class, _ in buildings
    }
    buildings_by_place = {
        "middle": ["house", "dot", "estate"],
        "wall": ["house", "annex", "estate"],
        "stand": ["arena"],
    }
    expected = [
        (place_id, building_id, None, class_by_id[building_id])
        for place_id, building_ids in buildings_by_place.items()
        for building_id in building_ids
    ]
    expected += [(None, None, None, "city"), ("next door", None, "cafe", "city")]
    assert_same_rows(
        joined_df,
        [*expected, ("open air", None, None, None), ("pitch", None, None, None)],
    )
