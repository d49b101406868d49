"""Publish staged extracts under a destination prefix. Data is copied on the executors."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from terracut.model import (
    DEFAULT_REGION,
    DEFAULT_RELEASE,
    DatasetError,
    DatasetSelection,
    Region,
    naming_failures,
)
from terracut.plans.release.extract import extract_all
from terracut.sources.folders import Location, join, list_names
from terracut.sources.parquet import (
    StagedOutput,
    Output,
    coalesce_to_target_size,
    write_concurrently,
)
from terracut.sources.schemas import partition_columns, read_with_merged_schema

log = logging.getLogger(__name__)

DEFAULT_PREFIX = "raw"


@dataclass(frozen=True)
class PublishResult:
    """The staged extracts (in input order) and published extracts (in name order) of one run."""

    staged: list[Output]
    published: list[Output]


def publish_datasets(
    spark: SparkSession,
    staging: Location,
    destination: Location,
    prefix: str = DEFAULT_PREFIX,
    names: Iterable[str] | None = None,
) -> list[Output]:
    """Publish the named extracts, or all top-level ``*.parquet`` entries of the staging folder.

    Rows, schema and partitioning are preserved; the small files left by a selective extract are
    compacted. Extracts are copied concurrently to temporary locations, then replace their published
    versions in name order. The first failure stops the job with an error naming the extract; those
    before it stay published and the rest are unchanged. Rerun the job to recover.
    """
    if names is None:
        names = (
            name for name in list_names(spark, staging) if name.endswith(".parquet")
        )

    def copy_extract(name: str) -> StagedOutput | DatasetError:
        try:
            with naming_failures("publish", name):
                staged_path = join(staging, name)
                df = coalesce_to_target_size(
                    read_with_merged_schema(spark, staged_path)
                )
                return StagedOutput(
                    df,
                    join(destination, prefix),
                    name,
                    partition_columns(spark, staged_path),
                )
        except DatasetError as error:
            return error

    published, first_error = [], None
    for name, result in write_concurrently(spark, copy_extract, sorted(names)).items():
        if isinstance(result, DatasetError):
            first_error = first_error or result
        elif first_error:
            result.discard()
        else:
            with naming_failures("publish", name):
                published.append(result.swap_in())
            log.info("published %s", published[-1].location)
    if first_error:
        raise first_error
    return published


def extract_and_publish(
    spark: SparkSession,
    source: Location,
    staging: Location,
    destination: Location,
    prefix: str = DEFAULT_PREFIX,
    datasets: DatasetSelection = None,
    release: str = DEFAULT_RELEASE,
    region: Region = DEFAULT_REGION,
) -> PublishResult:
    """Stage all extracts, then publish them. Other entries in the staging folder are ignored."""
    staged = extract_all(spark, source, staging, datasets, release, region)
    names = [extract.name for extract in staged]
    return PublishResult(
        staged, publish_datasets(spark, staging, destination, prefix, names)
    )
