"""Load raw extracts into catalog tables with an ingestion timestamp. Every load is a full refresh."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, first, struct

from terracut.model import DatasetSelection, resolve_datasets, naming_failures
from terracut.operators.features import geometry_bytes, union_by_theme
from terracut.plans.release.upkeep import expire
from terracut.sources.catalog import Database
from terracut.sources.folders import Location
from terracut.sources.release import read_extract
from terracut.sources.tables import read_features
from terracut.sources.warehouse import (
    IcebergWarehouse,
    Warehouse,
    create_warehouse,
    with_ingestion_time,
)

log = logging.getLogger(__name__)

COPY_COUNT_COLUMN = "_copies"


def deduplicate_features(features: DataFrame) -> DataFrame:
    """Deduplicate by ID, keeping all columns and recording each ID's input row count in ``_copies``."""
    grouped = features.groupBy("id").agg(
        first(struct("*")).alias("feature"), count("*").alias(COPY_COUNT_COLUMN)
    )
    return grouped.select("feature.*", COPY_COUNT_COLUMN)


def load_tables(
    spark: SparkSession,
    source: Location,
    warehouse_location: Location,
    database_name: str,
    datasets: DatasetSelection = None,
    *,
    load_time: datetime | None = None,
    drop_repeats: bool = False,
    keep_versions: int | None = None,
    iceberg_catalog: str | None = None,
) -> Database:
    """Create or replace the table ``<theme>_<type>`` from each extract in ``source``.

    Tables are replaced sequentially, each atomically. The first failure stops the load with an error
    naming the dataset; completed tables keep their new data and the rest are unchanged. Rerun the
    load to recover. ``keep_versions`` expires each table's older versions. If ``iceberg_catalog``
    is set, the tables are created in that catalog, which handles its own version expiration.
    """
    if iceberg_catalog and keep_versions:
        raise ValueError("an Iceberg catalog expires its own versions")
    selected_datasets = resolve_datasets(datasets)
    database = Database(spark, database_name, iceberg_catalog).ensure(
        warehouse_location
    )
    warehouse = Warehouse(database, warehouse_location)
    for dataset in selected_datasets:
        with naming_failures("load", dataset.name):
            df = read_extract(spark, source, dataset)
            df = with_ingestion_time(
                deduplicate_features(df) if drop_repeats else df, load_time
            )
            if iceberg_catalog:
                IcebergWarehouse(database, warehouse_location).replace(dataset.name, df)
            else:
                warehouse.replace(dataset.name, df, load_time)
            if keep_versions:
                expire(warehouse, dataset.name, keep_versions)
        log.info("loaded %s", database.identifier(dataset.name))
    return database


def load_without_repeats(
    spark: SparkSession, data_dir: Location, *, output: Location | None = None
) -> DataFrame:
    """Load deduplicated features and return them with the number of times each occurred in the source."""
    tables = {
        dataset: with_ingestion_time(deduplicate_features(df))
        for dataset, df in read_features(spark, data_dir).items()
    }
    return union_by_theme(
        create_warehouse(spark, output).replace_datasets(tables),
        lambda df: df.select(
            "id", col(COPY_COUNT_COLUMN).alias("copies"), geometry_bytes()
        ),
    )
