"""Reading releases and their raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from terracut.model import Dataset
from terracut.sources.folders import Location, join
from terracut.sources.schemas import read_with_merged_schema


def dataset_folder(source: Location, release: str, dataset: Dataset) -> str:
    """Return a dataset's partition folder within a release."""
    return join(
        source, "release", release, f"theme={dataset.theme}", f"type={dataset.type}"
    )


def with_dataset_columns(features: DataFrame, dataset: Dataset) -> DataFrame:
    """Add the ``theme`` and ``type`` columns, which a release stores only in its partition paths."""
    return features.withColumns(
        {"theme": lit(dataset.theme), "type": lit(dataset.type)}
    )


def read_release(
    spark: SparkSession, source: Location, release: str, dataset: Dataset
) -> DataFrame:
    """Read one dataset of a release with schema merging, adding ``theme`` and ``type`` as string columns.

    Only the dataset's folder is listed. Reading from the release root would list every
    dataset and apply one dataset's schema to all of them.
    """
    features = read_with_merged_schema(
        spark, dataset_folder(source, release, dataset), pathGlobFilter="*.parquet"
    )
    return with_dataset_columns(features, dataset)


def read_extract(spark: SparkSession, folder: Location, dataset: Dataset) -> DataFrame:
    """Read a dataset's raw extract, either a single file or a folder, using its stored schema."""
    return read_with_merged_schema(spark, join(folder, dataset.file_name))
