"""Run the release pipeline end to end and reconcile row counts across stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from terracut.model import (
    DEFAULT_REGION,
    DEFAULT_RELEASE,
    DatasetError,
    DatasetSelection,
    Region,
    resolve_datasets,
)
from terracut.operators.features import union_by_name, with_source_labels
from terracut.plans.release.crawl import crawl, raw_table_name
from terracut.plans.release.load import load_tables
from terracut.plans.release.publish import DEFAULT_PREFIX, extract_and_publish
from terracut.plans.release.saved_queries import rank_by_count
from terracut.sources.catalog import Database
from terracut.sources.folders import Location, join
from terracut.sources.release import read_release


def refresh_region(
    spark: SparkSession,
    source: Location,
    staging: Location,
    destination: Location,
    warehouse_location: Location,
    database_name: str,
    prefix: str = DEFAULT_PREFIX,
    datasets: DatasetSelection = None,
    release: str = DEFAULT_RELEASE,
    region: Region = DEFAULT_REGION,
    keep_versions: int | None = None,
    iceberg_catalog: str | None = None,
) -> DataFrame:
    """Extract, publish, crawl and load, stopping at the first stage that fails.

    A field type change fails the crawl, leaving the loaded tables unchanged. ``keep_versions`` and
    ``iceberg_catalog`` are passed to ``load_tables``; crawled tables always use the session catalog.

    Returns one row per ``theme`` with ``source_rows`` (from the release), ``published_rows`` (from the
    crawled table) and ``loaded_rows``. The theme with the most loaded rows has ``position`` 1.
    """
    selected_datasets = resolve_datasets(datasets)
    published_path = join(destination, prefix)
    extract_and_publish(
        spark, source, staging, destination, prefix, selected_datasets, release, region
    )
    database = Database(spark, database_name).ensure(warehouse_location)
    crawl_results = {
        result.table_name: result
        for result in crawl(spark, published_path, database_name)
    }
    for dataset in selected_datasets:
        if (
            result := crawl_results[raw_table_name(dataset.file_name)]
        ).status == "conflict":
            raise DatasetError(
                "crawl",
                dataset.name,
                f"conflicting types of {', '.join(result.fields)}",
            )
    load_options = {"keep_versions": keep_versions, "iceberg_catalog": iceberg_catalog}
    loaded_database = load_tables(
        spark,
        published_path,
        warehouse_location,
        database_name,
        selected_datasets,
        **load_options,
    )

    stage_readers = {
        "source_rows": lambda dataset: read_release(spark, source, release, dataset),
        "published_rows": lambda dataset: database.table(
            raw_table_name(dataset.file_name)
        ),
        "loaded_rows": lambda dataset: loaded_database.table(dataset.name),
    }
    counts = union_by_name(
        with_source_labels(
            read(dataset).agg(count("*").alias(stage)), theme=dataset.theme
        )
        for dataset in selected_datasets
        for stage, read in stage_readers.items()
    )
    return rank_by_count(
        counts.groupBy("theme").agg(
            *(F.sum(stage).alias(stage) for stage in stage_readers)
        ),
        "loaded_rows",
    )
