"""Extract from legacy releases that predate the current schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from terracut.functions.boxes import BBOX_FIELDS, get_bbox_fields, in_region
from terracut.model import BUILDINGS, DEFAULT_REGION, Dataset, Region
from terracut.sources.folders import Location
from terracut.sources.parquet import Output, write_parquet
from terracut.sources.release import with_dataset_columns
from terracut.sources.scratch import scratch_folder
from terracut.sources.tables import read_table

# Legacy releases store timestamps as ISO 8601 strings with second precision and either Z or a UTC offset.
ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)\z"


def to_current_schema(features: DataFrame) -> DataFrame:
    """Convert ``bbox``, ``num_floors`` and ``update_time`` to the current schema. Unconvertible values become null."""
    column_types = dict(features.dtypes)
    bounds = (
        col(bound).cast("float").alias(name)
        for bound, name in zip(get_bbox_fields(features), BBOX_FIELDS)
    )
    converted = {"bbox": when(col("bbox").isNotNull(), struct(*bounds))}
    if "num_floors" in column_types:
        converted["num_floors"] = col("num_floors").try_cast("int")
    if column_types.get("update_time") == "string":
        raw_timestamp = col("update_time")
        converted["update_time"] = when(
            raw_timestamp.rlike(ISO_INSTANT), raw_timestamp.try_cast("timestamp")
        )
    return features.withColumns(converted)


def extract_in_current_schema(
    features: DataFrame,
    output: Location,
    dataset: Dataset,
    region: Region = DEFAULT_REGION,
) -> Output:
    """Extract from any release into the current schema. The region filter runs first, at the source bbox precision."""
    converted = to_current_schema(in_region(features, region))
    return write_parquet(
        with_dataset_columns(converted, dataset), output, dataset.file_name
    )


def extract_legacy_release(
    spark: SparkSession,
    data_dir: Location,
    *,
    region: Region = DEFAULT_REGION,
    output: Location | None = None,
) -> DataFrame:
    """Extract the region's buildings from a legacy release into the current schema and read them back."""
    buildings = read_table(spark, data_dir, "buildings_legacy")
    extract = extract_in_current_schema(
        buildings, output or scratch_folder(spark, "extracts"), BUILDINGS, region
    )
    return extract.read().select(
        "id", "bbox.*", "height", "num_floors", "class", "update_time"
    )
