"""Attribute quality checks: column profiling and height outlier detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    isnan,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from terracut.functions.attributes import valid_height
from terracut.operators.features import (
    deduplicate_by_id,
    union_by_name,
    with_source_labels,
)
from terracut.operators.joins import prepare_lookup_table, null_safe_join
from terracut.operators.ordering import weighted_medians
from terracut.sources.folders import Location
from terracut.sources.scratch import checkpoint
from terracut.sources.tables import read_table

# Attributes shown in the previews, by table.
PREVIEWED_COLUMNS = {
    "places": ("id", "names.primary", "categories.primary", "confidence"),
    "buildings": ("id", "height", "num_floors", "class"),
}


def profile_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the missing count, exact distinct count and range of each column or nested field in one scan."""

    def build_column_stats(name: str) -> Column:
        is_numeric = isinstance(df.select(name).schema[0].dataType, NumericType)
        value = when(~isnan(name), col(name)) if is_numeric else col(name)
        numeric_value = (value if is_numeric else lit(None)).cast("double")
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(value)).alias("missing_count"),
            count_distinct(value).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )

    return df.agg(
        array([build_column_stats(name) for name in columns]).alias("columns")
    ).select(inline("columns"))


def find_height_outliers(buildings: DataFrame, factor: float = 4) -> DataFrame:
    """Return buildings whose height is invalid, or over ``factor`` times above or below their class's lower median."""
    heights = checkpoint(
        deduplicate_by_id(buildings.filter("height IS NOT NULL"), "class", "height")
    )
    counts = checkpoint(
        heights.filter(valid_height().isNotNull()).groupBy("class", "height").count()
    )
    medians = weighted_medians(counts, ["class"], "height", "count").selectExpr(
        "class", "lower_median AS median_height"
    )
    height = col("height")
    median = col("median_height")
    reason = (
        when(valid_height().isNull(), "impossible")
        .when(height > median * factor, "high")
        .when(height < median / factor, "low")
    )
    flagged = null_safe_join(
        heights, prepare_lookup_table(medians), ["class"], "left"
    ).withColumn("reason", reason)
    return flagged.filter("reason IS NOT NULL")


def profile_columns(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Profile the completeness and range of the attributes shown in the previews."""
    return union_by_name(
        with_source_labels(
            profile_table(read_table(spark, data_dir, table), columns), table_name=table
        )
        for table, columns in PREVIEWED_COLUMNS.items()
    )


def height_outliers(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return buildings whose reported height is invalid or an outlier for their class."""
    return find_height_outliers(read_table(spark, data_dir, "buildings"))
