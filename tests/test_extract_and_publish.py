"""Tests for extract and publish output, including after reruns and failures."""

import shutil
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from terracut.model import BUILDINGS, PLACES, DatasetError, Region
from terracut.plans.release.extract import count_in_region, extract_all, extract_dataset
from terracut.plans.release.legacy import extract_in_current_schema
from terracut.plans.release.publish import extract_and_publish, publish_datasets
from terracut.plans.release.refresh import refresh_region
from terracut.sources.folders import unique_name
from terracut.sources.parquet import coalesce_to_target_size, write_parquet
from terracut.sources.tables import read_table
from tests.support import brute_force
from tests.support.files import (
    get_compression_codecs,
    create_release_layout,
    names_in,
    get_file_mtimes,
)


@pytest.fixture
def source(awkward_dir, tmp_path) -> Path:
    return create_release_layout(awkward_dir, tmp_path / "a source")


def kept(data_dir, table):
    return list(filter(brute_force.in_region, brute_force.rows(data_dir, table)))


def test_extract_preserves_values_and_types(spark, awkward_dir, source, tmp_path):
    extract = extract_dataset(spark, source, tmp_path / "out", PLACES)

    assert extract.location == f"{tmp_path}/out/places_place.parquet"
    assert get_compression_codecs(extract.location) == {"ZSTD"}
    written_table = pq.read_table(extract.location)
    assert (
        written_table.schema.types[:-2]
        == pq.read_schema(f"{awkward_dir}/places.parquet").types
    )
    expected = [
        {**row, "theme": "places", "type": "place"}
        for row in kept(awkward_dir, "places")
    ]
    assert sorted(map(repr, written_table.to_pylist())) == sorted(map(repr, expected))
    assert count_in_region(spark, source, PLACES).collect() == [
        ("places", "place", len(expected))
    ]


def test_rerun_overwrites_extract_and_preserves_schema_when_empty(
    spark, source, tmp_path
):
    schema = extract_dataset(spark, source, tmp_path / "out", BUILDINGS).read().schema
    location = extract_dataset(
        spark, source, tmp_path / "out", BUILDINGS, region=Region(20, -80, 21, -79)
    ).location
    written_df = spark.read.parquet(location)
    assert (written_df.count(), written_df.schema) == (0, schema)


def test_extract_all_preserves_input_order_and_fails_fast(spark, source, tmp_path):
    extracts = extract_all(
        spark, source, tmp_path / "all", ["places:place", "buildings:building"]
    )
    assert [extract.name for extract in extracts] == [
        "places_place.parquet",
        "buildings_building.parquet",
    ]

    with pytest.raises(DatasetError, match="could not extract base_water"):
        extract_all(
            spark,
            source,
            tmp_path / "some",
            ["places:place", "base:water", "buildings:building"],
        )
    assert names_in(tmp_path / "some") == ["places_place.parquet"]


def test_publish_copies_top_level_datasets_without_modifying_staging(
    spark, awkward_dir, tmp_path
):
    staging_dir = tmp_path / "staging"
    (staging_dir / "old").mkdir(parents=True)
    (staging_dir / "notes.txt").write_text("not data")
    for name, table in {"b": "places", "a": "boundaries", "old/c": "places"}.items():
        shutil.copy(f"{awkward_dir}/{table}.parquet", staging_dir / f"{name}.parquet")
    mtimes_before = get_file_mtimes(staging_dir)

    publish_datasets(spark, staging_dir, tmp_path / "bucket", "/region/raw/")
    published = publish_datasets(spark, staging_dir, tmp_path / "bucket", "region/raw")

    assert [output.name for output in published] == ["a.parquet", "b.parquet"]
    assert names_in(tmp_path / "bucket/region/raw") == ["a.parquet", "b.parquet"]
    assert published[1].read().count() == len(brute_force.rows(awkward_dir, "places"))
    assert get_file_mtimes(staging_dir) == mtimes_before


def test_publish_rejects_same_source_and_destination(spark, source, tmp_path):
    extract_dataset(spark, source, tmp_path / "my raw", PLACES)
    mtimes_before = get_file_mtimes(tmp_path / "my raw")
    with pytest.raises(DatasetError):
        publish_datasets(spark, tmp_path / "my raw", f"file://{tmp_path}", "my raw")
    assert get_file_mtimes(tmp_path / "my raw") == mtimes_before


@pytest.mark.parametrize("name", ["", ".", "..", "a/../.."])
def test_write_parquet_rejects_unsafe_output_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="not a plain output name"):
        write_parquet(spark.range(1), tmp_path, name)


def test_publish_requires_all_extracts_and_skips_stale_staged_data(
    spark, source, tmp_path
):
    paths = (source, tmp_path / "staging", tmp_path / "bucket")
    with pytest.raises(DatasetError):
        extract_and_publish(
            spark, *paths, datasets=["buildings:building", "base:water"]
        )
    assert not (tmp_path / "bucket").exists()

    publication = extract_and_publish(spark, *paths, datasets=[PLACES])
    assert [
        output.location for output in publication.staged + publication.published
    ] == [
        f"{tmp_path}/staging/places_place.parquet",
        f"{tmp_path}/bucket/raw/places_place.parquet",
    ]
    assert names_in(tmp_path / "bucket/raw") == ["places_place.parquet"]


def test_refresh_reconciles_row_counts_and_is_idempotent(
    spark, awkward_dir, source, tmp_path
):
    arguments = (
        source,
        tmp_path / "staging",
        tmp_path / "bucket",
        tmp_path / "warehouse",
        unique_name("test"),
    )
    total_count = len(brute_force.rows(awkward_dir, "places"))
    in_region_count = len(kept(awkward_dir, "places"))
    for _ in range(2):
        report_df = refresh_region(spark, *arguments, datasets=[PLACES])
        assert report_df.collect() == [
            ("places", total_count, in_region_count, in_region_count, 1)
        ]


@pytest.mark.parametrize("table", ["buildings_legacy", "buildings"])
def test_legacy_and_current_releases_are_extracted_in_current_schema(
    spark, awkward_dir, tmp_path, table
):
    extract = extract_in_current_schema(
        read_table(spark, awkward_dir, table), tmp_path, BUILDINGS
    )
    written_df = spark.read.parquet(extract.location).drop("theme", "type")
    assert set(written_df.dtypes) <= set(
        read_table(spark, awkward_dir, "buildings").dtypes
    )
    assert "geometry" in written_df.columns


def test_partitions_are_coalesced_to_target_file_size(spark):
    num_files = 2 * spark.sparkContext.defaultParallelism
    eight_byte_rows_df = spark.range(
        num_files * 512 * 2**20 // 8, numPartitions=4 * num_files
    )
    assert (
        coalesce_to_target_size(eight_byte_rows_df).rdd.getNumPartitions() == num_files
    )


def test_extract_merges_schemas_across_files(spark, awkward_dir, source, tmp_path):
    shutil.copy(
        f"{awkward_dir}/places_prior.parquet",
        next(source.rglob("type=place")) / "part-1.parquet",
    )
    extract_df = extract_dataset(spark, source, tmp_path, PLACES).read()
    assert {"website", "sources"} <= set(extract_df.columns)
    websites = [
        row["website"]
        for row in kept(awkward_dir, "places_prior")
        if row["website"] is not None
    ]
    assert extract_df.filter("website IS NOT NULL").count() == len(websites)


def test_publish_preserves_partition_directories(spark, tmp_path):
    partitions = {"tag=1.10/zone=007": [1], "tag=1.1/zone=7": [2, 3]}
    for partition_dir, values in partitions.items():
        (tmp_path / "staging/a.parquet" / partition_dir).mkdir(parents=True)
        pq.write_table(
            pa.table({"value": values}),
            tmp_path / "staging/a.parquet" / partition_dir / "part-0.parquet",
        )
    publish_datasets(spark, tmp_path / "staging", tmp_path)
    for partition_dir, values in partitions.items():
        assert pq.read_table(
            tmp_path / "raw/a.parquet" / partition_dir
        ).to_pydict() == {"value": values}


def test_republish_fails_fast_without_data_loss(spark, tmp_path):
    def stage_datasets(value):
        for name in "abc":
            (tmp_path / f"staging/{name}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(
                pa.table({"value": [value]}),
                tmp_path / f"staging/{name}.parquet/part-0.parquet",
            )

    def read_published_values():
        return [
            pq.read_table(tmp_path / "raw" / name)["value"].to_pylist()
            for name in names_in(tmp_path / "raw")
        ]

    stage_datasets("old")
    publish_datasets(spark, tmp_path / "staging", tmp_path)
    stage_datasets("new")
    # Corrupt the first Parquet page so that the copy fails after it has started.
    corrupt_file = tmp_path / "staging/b.parquet/part-0.parquet"
    corrupt_file.write_bytes(b"PAR1" + b"\xff" * 16 + corrupt_file.read_bytes()[20:])
    with pytest.raises(DatasetError, match="could not publish b.parquet"):
        publish_datasets(spark, tmp_path / "staging", tmp_path)
    assert read_published_values() == [["new"], ["old"], ["old"]]
    assert not list((tmp_path / "raw").glob(".draft*"))

    stage_datasets("new")
    publish_datasets(spark, tmp_path / "staging", tmp_path)
    assert read_published_values() == [["new"]] * 3


def test_refresh_fails_on_column_type_change_before_loading(
    spark, awkward_dir, source, tmp_path
):
    database = unique_name("test")
    arguments = (
        source,
        tmp_path / "staging",
        tmp_path / "bucket",
        tmp_path / "warehouse",
        database,
    )
    source_file = next(source.rglob("type=building")) / "part-0.parquet"
    shutil.copy(f"{awkward_dir}/buildings_legacy.parquet", source_file)
    (report,) = refresh_region(spark, *arguments, datasets=[BUILDINGS]).collect()
    mtimes_before = get_file_mtimes(tmp_path / "warehouse")

    shutil.copy(f"{awkward_dir}/buildings.parquet", source_file)
    with pytest.raises(
        DatasetError,
        match="could not crawl buildings_building: .* num_floors, update_time",
    ):
        refresh_region(spark, *arguments, datasets=[BUILDINGS])
    assert get_file_mtimes(tmp_path / "warehouse") == mtimes_before
    assert spark.table(f"{database}.buildings_building").count() == report.loaded_rows
    assert spark.table(f"{database}.raw_buildings_building").count() == len(
        kept(awkward_dir, "buildings")
    )


def test_refresh_loads_into_given_catalog(spark, source, tmp_path):
    arguments = (
        source,
        tmp_path / "staging",
        tmp_path / "bucket",
        tmp_path / "warehouse",
        unique_name("test"),
    )
    with mock.patch("terracut.plans.release.refresh.load_tables") as mock_load:
        mock_load.return_value.table.return_value = spark.range(3)
        report_df = refresh_region(
            spark, *arguments, datasets=[PLACES], iceberg_catalog="lake"
        )
    assert (
        mock_load.call_args.kwargs["iceberg_catalog"],
        report_df.first().loaded_rows,
    ) == ("lake", 3)
