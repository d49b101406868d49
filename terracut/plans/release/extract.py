"""Extract a region from a release.

An extract runs as a single stage with no shuffle: the bounding box filter is pushed down to the
Parquet scan, which skips row groups outside the region, and each task writes its matching rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from terracut.functions.boxes import in_region
from terracut.model import (
    DEFAULT_REGION,
    DEFAULT_RELEASE,
    Dataset,
    DatasetSelection,
    Region,
    resolve_datasets,
    naming_failures,
)
from terracut.operators.features import union_by_theme, with_source_labels
from terracut.sources.folders import Location
from terracut.sources.parquet import Output, write_parquet
from terracut.sources.release import read_release
from terracut.sources.tables import read_features

log = logging.getLogger(__name__)


def extract_dataset(
    spark: SparkSession,
    source: Location,
    output: Location,
    dataset: Dataset,
    release: str = DEFAULT_RELEASE,
    region: Region = DEFAULT_REGION,
) -> Output:
    """Write the dataset's features in the region, with all columns, to ``<theme>_<type>.parquet``."""
    with naming_failures("extract", dataset.name):
        features = in_region(read_release(spark, source, release, dataset), region)
        extract = write_parquet(features, output, dataset.file_name)
    log.info(
        "extracted %s of release %s to %s", dataset.name, release, extract.location
    )
    return extract


def extract_all(
    spark: SparkSession,
    source: Location,
    output: Location,
    datasets: DatasetSelection = None,
    release: str = DEFAULT_RELEASE,
    region: Region = DEFAULT_REGION,
) -> list[Output]:
    """Extract the datasets in the given order. The first failure stops the job; completed extracts are kept."""
    return [
        extract_dataset(spark, source, output, dataset, release, region)
        for dataset in resolve_datasets(datasets)
    ]


def count_in_region(
    spark: SparkSession,
    source: Location,
    dataset: Dataset,
    release: str = DEFAULT_RELEASE,
    region: Region = DEFAULT_REGION,
) -> DataFrame:
    """Return the extract's row count as ``theme``, ``type`` and ``cnt``, without writing any output."""
    features = in_region(read_release(spark, source, release, dataset), region)
    return with_source_labels(
        features.agg(count("*").alias("cnt")), theme=dataset.theme, type=dataset.type
    )


def estimate_region_count(
    spark: SparkSession, data_dir: Location, *, region: Region = DEFAULT_REGION
) -> DataFrame:
    """Count each theme's rows in the region, to size an extract before running it.

    Only the four bbox columns of row groups that intersect the region are read. Sampling rows
    would read the same pages, and sampling files is biased for spatially sorted data, so an exact
    count is the cheapest reliable estimate.
    """
    return union_by_theme(
        read_features(spark, data_dir),
        lambda df: in_region(df, region).agg(count("*").alias("estimate")),
    )
