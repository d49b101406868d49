"""Tests for loading, replacing and listing catalog tables, and for writing query results."""

import random
import shutil
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, expr

from terracut.model import BUILDINGS, PLACES, DatasetError
from terracut.plans.release.load import load_tables
from terracut.plans.release.saved_queries import places_preview, theme_counts
from terracut.plans.release.upkeep import reopen_database
from terracut.session import create_local_dataframe
from terracut.sources.catalog import Database
from terracut.sources.folders import unique_name
from terracut.sources.results import write_result
from terracut.sources.tables import read_table
from terracut.sources.warehouse import IcebergWarehouse, with_ingestion_time
from tests.support import brute_force
from tests.support.awkward_data import NAMES, NAN
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.files import get_compression_codecs, names_in, get_file_mtimes


def test_replace_updates_rows_and_schema_without_affecting_existing_readers(
    spark, warehouse, tmp_path
):
    old_df = warehouse.replace("t", spark.range(3))
    warehouse.replace("t", spark.sql("SELECT 'x' AS other"))

    assert warehouse.table("t").collect() == [("x",)]
    assert old_df.count() == 3
    assert get_compression_codecs(tmp_path) == {"ZSTD"}


def test_failed_replace_leaves_table_unchanged(spark, warehouse):
    failing_df = spark.range(100, numPartitions=4).select(
        expr("IF(id = 99, raise_error('made up'), id) AS other")
    )
    with pytest.raises(Exception, match="made up"):
        warehouse.replace("t", failing_df)
    assert not warehouse.database.has_table("t")

    warehouse.replace("t", spark.range(3))
    with pytest.raises(Exception, match="made up"):
        warehouse.replace("t", failing_df)
    assert_same_rows(warehouse.table("t"), [(0,), (1,), (2,)])


def test_retire_versions_deletes_only_current_run_parts_and_reports_orphans(
    spark, warehouse, restart, tmp_path
):
    previous_run_df = warehouse.replace("t", spark.range(9))
    orphaned_parts = [
        warehouse.state("t").parts[0],
        warehouse.write_part("t", spark.range(8)),
    ]
    restarted = restart(warehouse)
    for row_count in (1, 2, 3):
        restarted.replace("t", spark.range(row_count))
    restarted.write_part("t", spark.range(4))

    assert restarted.retire_versions("t", keep=1) == sorted(
        f"{restarted.folder('t')}/{part.name}" for part in orphaned_parts
    )
    assert len(names_in(tmp_path / "warehouse" / warehouse.database.name / "t")) == 3
    assert (previous_run_df.count(), restarted.table("t").count()) == (9, 3)


def test_load_applies_version_retention_and_database_reopens_from_storage(
    spark, awkward_dir, warehouse, restart, tmp_path
):
    load_args = (tmp_path, warehouse.location, warehouse.database.name, [PLACES])
    for table in ("places_prior", "places_prior", "places"):
        shutil.copy(f"{awkward_dir}/{table}.parquet", tmp_path / PLACES.file_name)
        loaded_db = load_tables(spark, *load_args, keep_versions=2)
    assert len(names_in(tmp_path / "warehouse" / loaded_db.name / PLACES.name)) == 2
    for name in (PLACES.name, "never_finished"):
        warehouse.write_part(name, spark.range(1))

    new_session = restart(warehouse).spark
    mtimes_before = get_file_mtimes(tmp_path)
    for _ in range(2):
        reopened_db = reopen_database(new_session, warehouse.location, loaded_db.name)
        assert reopened_db.tables().collect() == [(PLACES.name,)]
        assert_same_rows(
            places_preview(reopened_db), to_tuples(places_preview(loaded_db))
        )
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert (
        load_tables(new_session, *load_args).table(PLACES.name).count()
        == loaded_db.table(PLACES.name).count()
    )
    with pytest.raises(ValueError, match="no database"):
        reopen_database(new_session, warehouse.location, "other")


def test_rollback_restores_rows_and_schema_and_preserves_history(spark, warehouse):
    days = [datetime(2025, 1, 1 + offset, tzinfo=timezone.utc) for offset in range(5)]
    warehouse.replace("t", spark.range(2), days[1])
    warehouse.replace("t", spark.sql("SELECT 'x' AS other"), days[3])
    assert_same_rows(warehouse.roll_back("t", days[2], time=days[4]), [(0,), (1,)])
    assert warehouse.as_of("t", days[3]).collect() == [("x",)]

    warehouse.retire_versions("t", keep=1)
    for unavailable_time in (days[0], days[3]):
        with pytest.raises(ValueError, match="no kept state"):
            warehouse.roll_back("t", unavailable_time)
    assert (warehouse.state("t").version, warehouse.table("t").count()) == (3, 2)


def test_writes_coalesce_small_partitions_and_compaction_meets_target_file_size(
    spark, warehouse
):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(40_000, numPartitions=8 * cores).selectExpr(
        "id", "md5(string(id)) AS noise"
    )
    assert len(warehouse.replace("t", df).inputFiles()) == cores
    assert len(warehouse.replace("t", df, target_bytes=None).inputFiles()) == 8 * cores

    compacted_df = warehouse.compact("t", target_bytes=300_000)
    file_sizes = [
        Path(urlsplit(file).path).stat().st_size for file in compacted_df.inputFiles()
    ]
    assert 150_000 < min(file_sizes) <= max(file_sizes) < 330_000
    assert_same_rows(compacted_df, to_tuples(df))


def test_append_bounds_part_count_and_small_batch_does_not_rewrite_parts(
    spark, warehouse
):
    warehouse.clear("t", spark.range(0).schema)
    for batch_id in range(10):
        warehouse.append(
            "t", spark.range(5000, numPartitions=1), batch_id, merge=lambda df: df
        )
    parts_before = warehouse.state("t").parts
    for _ in range(2):
        warehouse.append("t", spark.range(1, numPartitions=1), 10, merge=lambda df: df)

    assert len(parts_before) <= 5 and warehouse.state("t").parts[:-1] == parts_before
    assert warehouse.table("t").count() == 50_001


def test_table_listing_excludes_companion_tables_and_temp_views(spark, warehouse):
    warehouse.replace("t", spark.range(0))
    warehouse.companion("parts").replace("helper", spark.range(0))
    spark.range(1).createTempView(unique_name("view"))
    assert warehouse.database.ensure().tables().collect() == [("t",)]


def test_ingestion_time_is_constant_and_overwrites_existing_column(spark):
    df = spark.range(100, numPartitions=4).withColumn("_ingested_at", col("id"))
    assert with_ingestion_time(df).select("_ingested_at").distinct().count() == 1
    ingested_at = datetime(2025, 1, 22, tzinfo=timezone.utc)
    assert to_tuples(with_ingestion_time(df, ingested_at).limit(1)) == [
        (0, ingested_at)
    ]


def test_failed_load_reports_dataset_and_completes_on_rerun(
    spark, awkward_dir, tmp_path
):
    database = Database(spark, unique_name("test"))
    load_args = (
        tmp_path,
        tmp_path / "it's a warehouse",
        database.name,
        [PLACES, BUILDINGS],
    )
    shutil.copy(f"{awkward_dir}/places.parquet", tmp_path / PLACES.file_name)
    with pytest.raises(DatasetError, match="could not load buildings_building"):
        load_tables(spark, *load_args)
    assert database.tables().collect() == [("places_place",)]

    shutil.copy(f"{awkward_dir}/buildings.parquet", tmp_path / BUILDINGS.file_name)
    load_tables(spark, *load_args)
    expected_counts = {
        table: len(brute_force.rows(awkward_dir, table))
        for table in ("places", "buildings")
    }
    assert (
        dict(to_tuples(theme_counts(database, [PLACES, BUILDINGS]).drop("position")))
        == expected_counts
    )
    assert places_preview(database, rows=7, repeatable=False).count() == 7

    load_tables(spark, *load_args, drop_repeats=True)
    assert database.table(BUILDINGS.name).count() == len(
        brute_force.read_unique_rows(awkward_dir, "buildings")
    )


def test_iceberg_replace_uses_create_or_replace(warehouse):
    mock_df = mock.Mock()
    writer = mock_df.writeTo.return_value
    writer.using.return_value = writer.tableProperty.return_value = writer
    IcebergWarehouse(warehouse.database, warehouse.location).replace("t", mock_df)

    writer.using.assert_called_once_with("iceberg")
    writer.tableProperty.assert_any_call("write.target-file-size-bytes", "536870912")
    writer.tableProperty.assert_any_call("write.parquet.compression-codec", "zstd")
    writer.createOrReplace.assert_called_once()


def test_results_round_trip_without_overwriting_previous_results(spark, tmp_path):
    # Generate strings from characters that commonly break CSV parsers.
    rng = random.Random(5)
    special_chars = " \t\r\n\",\\#'\N{BOM}\N{LINE SEPARATOR}\x00\x1a\x85aN"
    texts = NAMES + [
        "".join(rng.choices(special_chars, k=rng.randint(1, 5))) for _ in range(2000)
    ]
    timestamp = datetime(2025, 1, 22, 1, 2, 3, 456789, timezone.utc)
    numbers = [None, NAN, 0.1, -1e300]
    blobs = [None, b"", b"\xff\n"]
    rows = [
        (text, rng.choice(numbers), timestamp, rng.choice(blobs), text)
        for text in texts
    ]
    df = create_local_dataframe(
        spark,
        rows,
        "first string, number double, moment timestamp, bytes binary, last string",
    )

    first_result = write_result(df, tmp_path)
    second_result = write_result(df.limit(0), tmp_path)

    assert_same_rows(first_result.read(), rows)
    assert second_result.read().count() == 0
    assert names_in(tmp_path / "query-results") == sorted(
        [first_result.name, second_result.name]
    )


def test_nested_results_are_stored_as_json(spark, awkward_dir, tmp_path):
    places_df = read_table(spark, awkward_dir, "places")
    assert_same_rows(write_result(places_df, tmp_path).read(), to_tuples(places_df))
