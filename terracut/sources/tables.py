"""Reading data folders, which hold one ``<name>.parquet`` per table and are the input to the named queries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from terracut.model import BOUNDARIES, BUILDINGS, DEFAULT_DATASETS, PLACES, Dataset
from terracut.session import run_concurrently
from terracut.sources.catalog import Database
from terracut.sources.folders import Location, join
from terracut.sources.warehouse import create_scratch_database

FEATURE_TABLES = {PLACES: "places", BUILDINGS: "buildings", BOUNDARIES: "boundaries"}


def table_location(data_dir: Location, name: str) -> str:
    return join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: Location, name: str) -> DataFrame:
    """Read one table from a data folder, using its stored schema."""
    return spark.read.parquet(table_location(data_dir, name))


def read_features(spark: SparkSession, data_dir: Location) -> dict[Dataset, DataFrame]:
    """Read the places, buildings and boundaries tables, keyed by dataset."""
    return run_concurrently(
        spark,
        lambda dataset: read_table(spark, data_dir, FEATURE_TABLES[dataset]),
        FEATURE_TABLES,
    )


def register_external_tables(
    spark: SparkSession,
    data_dir: Location,
    datasets: Iterable[Dataset] = DEFAULT_DATASETS,
) -> Database:
    """Register a data folder's files as external ``<theme>_<type>`` tables in a new database."""
    database = create_scratch_database(spark)

    def register_dataset(dataset: Dataset) -> None:
        name = FEATURE_TABLES[dataset]
        database.register(
            dataset.name,
            table_location(data_dir, name),
            read_table(spark, data_dir, name).schema,
        )

    run_concurrently(spark, register_dataset, datasets)
    return database
