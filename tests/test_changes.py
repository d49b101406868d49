"""Tests for incremental updates: batch merges, change feeds, and streaming jobs across restarts and replays."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from terracut.functions.boxes import in_region
from terracut.model import BUILDINGS
from terracut.operators.features import deduplicate_by_id
from terracut.plans.changes.feed import apply_feed, as_of, versions
from terracut.plans.changes.releases import merge_into
from terracut.sources.tables import read_table
from terracut.sources.warehouse import with_ingestion_time
from terracut.streaming.arrivals import FileStreamConfig
from terracut.streaming.counts import start_change_counts
from terracut.streaming.crossings import RegionCrossings
from terracut.streaming.extract import start_extract
from terracut.streaming.upserts import LivePlaces
from tests.support.awkward_data import SCHEMAS, START, feature, write_tables
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.files import get_compression_codecs
from tests.support.geometry import wkb

INSIDE = wkb("POINT", (-80, 46))
OUTSIDE = wkb("POINT", (10, 46))


def make_change(
    change_id, place_id, minute, geometry=INSIDE, change_type="changed", delay_s=0
):
    changed_at = START + timedelta(minutes=minute)
    timestamps = {
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(seconds=delay_s),
    }
    return feature(
        "",
        geometry,
        change_id=change_id,
        place_id=place_id,
        change_type=change_type,
        **timestamps,
    )


class StreamHarness:
    """Writes files to a landing directory and runs a streaming job until all available input is processed."""

    def __init__(self, base_dir):
        self._folder, self._files = base_dir, 0
        self.arrivals = FileStreamConfig(
            base_dir / "landing", base_dir / "checkpoint", max_files_per_batch=1
        )
        self.arrivals.landing.mkdir()

    def land(self, rows):
        table = (
            pa.Table.from_pylist(rows, pa.schema(SCHEMAS["place_changes"]))
            if isinstance(rows, list)
            else rows
        )
        self._files += 1
        pq.write_table(table, self.arrivals.landing / f"{self._files}.parquet")

    def run(self, start_query):
        start_query(self.arrivals).awaitTermination()

    def replay(self, start_query):
        """Replay the last micro-batch, simulating a crash between its writes and its checkpoint commit."""
        for commit_file in self._folder.glob(f"checkpoint/commits/*{self._files - 1}*"):
            commit_file.unlink()
        self.run(start_query)


@pytest.fixture
def deliveries(tmp_path):
    return StreamHarness(tmp_path)


@pytest.fixture
def places(spark, tmp_path):
    rows = [
        *(feature(place_id, INSIDE) for place_id in "aabc"),
        feature("far", OUTSIDE),
    ]
    return read_table(spark, write_tables(tmp_path, places=rows), "places")


def test_merge_evolves_schema_and_is_idempotent(spark, awkward_dir, warehouse):
    prior_df, current_df = (
        read_table(spark, awkward_dir, name) for name in ("places_prior", "places")
    )
    warehouse.replace("places", with_ingestion_time(deduplicate_by_id(prior_df)))
    merged_df = merge_into(warehouse, "places", current_df)

    assert set(merged_df.columns) == {
        *prior_df.columns,
        *current_df.columns,
        "_ingested_at",
    }
    assert merged_df.schema["names"].dataType.names == ["primary", "common"]
    assert_same_rows(merge_into(warehouse, "places", current_df), to_tuples(merged_df))


def test_apply_feed_is_idempotent(spark, awkward_dir, warehouse):
    changes_df = read_table(spark, awkward_dir, "place_changes")
    warehouse.replace(
        "places", with_ingestion_time(read_table(spark, awkward_dir, "places"))
    )
    first_run_df = apply_feed(warehouse, "places", changes_df)

    assert_same_rows(
        apply_feed(warehouse, "places", changes_df), to_tuples(first_run_df)
    )
    assert {row.reason for row in warehouse.table("places_quarantine").collect()} == {
        "no_time",
        "unknown_type",
    }


def test_history_supports_point_in_time_queries(spark, tmp_path):
    changes = [
        make_change(1, "a", 0),
        make_change(2, "a", 10),
        make_change(3, "a", 20, change_type="removed"),
        make_change(4, "a", 30),
    ]
    history_df = versions(
        read_table(
            spark, write_tables(tmp_path, place_changes=changes), "place_changes"
        )
    )
    for minute, expected_ids in {-1: [], 9: [1], 10: [2], 25: [], 99: [4]}.items():
        assert [
            row.change_id
            for row in as_of(
                history_df, lit(START + timedelta(minutes=minute))
            ).collect()
        ] == expected_ids


def test_streaming_extract_ingests_each_file_exactly_once(
    spark, awkward_dir, warehouse, restart, deliveries, tmp_path
):
    buildings_df = read_table(spark, awkward_dir, "buildings")
    arrow_table = pq.read_table(f"{awkward_dir}/buildings.parquet")

    def start_query(config):
        return start_extract(warehouse, config, BUILDINGS, buildings_df.schema)

    deliveries.land(arrow_table[:100])
    deliveries.run(start_query)
    warehouse = restart(warehouse)
    deliveries.land(arrow_table[100:200])
    deliveries.land(arrow_table[200:])
    deliveries.run(start_query)
    deliveries.replay(start_query)

    result_df = restart(warehouse).reopen().table(BUILDINGS.name)
    assert result_df.columns == [*buildings_df.columns, "theme", "type", "_ingested_at"]
    assert_same_rows(
        result_df.select(buildings_df.columns), to_tuples(in_region(buildings_df))
    )
    assert get_compression_codecs(tmp_path / "warehouse") == {"ZSTD"}


def test_live_places_applies_each_batch_and_ignores_stale_changes(
    spark, warehouse, restart, deliveries, places
):
    def get_change_ids():
        return dict(
            to_tuples(warehouse.table("places_place").select("id", "change_id"))
        )

    LivePlaces(warehouse).load(places)
    assert get_change_ids() == {"a": None, "b": None, "c": None}

    deliveries.land(
        [
            make_change(1, "a", 10, change_type="removed"),
            make_change(2, "b", 10, OUTSIDE),
            make_change(3, "far", 10),
        ]
    )
    deliveries.run(LivePlaces(warehouse).start)
    assert get_change_ids() == {"c": None, "far": 3}

    warehouse = restart(warehouse)
    stale_changes = [make_change(4, "a", 5), make_change(0, "b", 10)]
    deliveries.land(
        [
            *stale_changes,
            make_change(5, "far", 10),
            make_change(6, "c", 1, change_type="merged"),
        ]
    )
    deliveries.run(LivePlaces(warehouse).start)
    assert get_change_ids() == {"c": None, "far": 5}

    rows_before_replay = to_tuples(warehouse.table("places_place"))
    deliveries.replay(LivePlaces(warehouse).start)
    assert_same_rows(warehouse.table("places_place"), rows_before_replay)
    quarantined_df = spark.read.parquet(LivePlaces(warehouse).quarantine)
    assert to_tuples(quarantined_df.select("change_id", "reason")) == [
        (6, "unknown_type")
    ]


def test_change_counts_deduplicate_across_batches_and_restarts(
    warehouse, restart, deliveries
):
    def start_query(config):
        return start_change_counts(warehouse, config)

    deliveries.land(
        [make_change(1, "a", 0, delay_s=-0.5), make_change(1, "a", 0, delay_s=-0.5)]
    )
    deliveries.run(start_query)
    assert to_tuples(warehouse.table("change_counts")) == [(START, "changed", 1, 0, -1)]

    warehouse = restart(warehouse)
    duplicate = make_change(1, "a", 0, delay_s=-0.5)
    deliveries.land(
        [
            duplicate,
            make_change(2, "a", 59, delay_s=3601),
            make_change(3, "a", 1, delay_s=3600.9),
        ]
    )
    deliveries.run(start_query)
    deliveries.replay(start_query)
    assert to_tuples(warehouse.table("change_counts")) == [
        (START, "changed", 3, 1, 3601)
    ]

    deliveries.land([make_change(2, "a", 59, delay_s=3601)])
    deliveries.run(start_query)
    assert to_tuples(warehouse.table("change_counts")) == [
        (START, "changed", 3, 1, 3601)
    ]
    with pytest.raises(ValueError, match="has finished 3 batches, but its table has 0"):
        start_change_counts(warehouse, deliveries.arrivals, "lost_table")
    with pytest.raises(ValueError, match="has finished 0 batches, but its table has 3"):
        start_query(
            FileStreamConfig(
                deliveries.arrivals.landing,
                deliveries.arrivals.landing / "lost_progress",
            )
        )


def test_late_changes_correct_region_crossings(warehouse, restart, deliveries, places):
    def get_crossings():
        return sorted(
            to_tuples(
                warehouse.table("region_crossings").select("change_id", "direction")
            )
        )

    RegionCrossings(warehouse).load(places)
    deliveries.land(
        [
            make_change(1, "a", 10, OUTSIDE),
            make_change(2, "b", 10),
            make_change(3, "far", 10),
        ]
    )
    deliveries.run(RegionCrossings(warehouse).start)
    assert get_crossings() == [(1, "leave"), (3, "enter")]

    warehouse = restart(warehouse)
    deliveries.land(
        [
            make_change(4, "a", 5, change_type="removed"),
            make_change(5, "b", 5, OUTSIDE),
            make_change(2, "b", 10),
        ]
    )
    deliveries.run(RegionCrossings(warehouse).start)
    deliveries.replay(RegionCrossings(warehouse).start)
    assert get_crossings() == [(2, "enter"), (3, "enter"), (4, "leave"), (5, "leave")]
    assert restart(warehouse).reopen().table("region_crossings").count() == 4


@pytest.mark.parametrize("job", [LivePlaces, RegionCrossings])
def test_small_batch_after_large_batches_has_low_write_amplification(
    warehouse, deliveries, places, tmp_path, job
):
    job(warehouse).load(places)
    for batch in range(4):
        change_ids = range(600 * batch, 600 * batch + 600)
        deliveries.land(
            [
                make_change(
                    n, "busy" if n % 3 else f"p{n}", n, OUTSIDE if n % 2 else INSIDE
                )
                for n in change_ids
            ]
        )
    deliveries.run(job(warehouse).start)
    existing_files = set((tmp_path / "warehouse").rglob("part-*.parquet"))

    deliveries.land([make_change(9999, "busy", 100.5, OUTSIDE)])
    deliveries.run(job(warehouse).start)
    new_files = set((tmp_path / "warehouse").rglob("part-*.parquet")) - existing_files
    assert 1 <= sum(pq.read_metadata(file).num_rows for file in new_files) <= 3
