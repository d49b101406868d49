"""Common pre- and post-processing transformations for feature tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, lit

from terracut.functions.boxes import has_centre, with_bbox_centre
from terracut.functions.points import VALID_LON_LAT_SQL, with_point_coordinates
from terracut.model import Dataset

POSITION_COLUMNS = ["lon", "lat"]


def deduplicate_by_id(features: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate features by ``id``, keeping ``id`` and the given columns (all columns by default).

    Rows with the same ID are assumed to be identical. They are deduplicated map-side before the
    shuffle, so a heavily duplicated feature doesn't overload a single reducer.
    """
    return (features.select("id", *columns) if columns else features).dropDuplicates(
        ["id"]
    )


def get_valid_points(places: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``id``, ``lon``, ``lat`` and the given columns for each unique place that is a valid lon/lat point."""
    points = with_point_coordinates(places.select("id", "geometry", *columns))
    return deduplicate_by_id(points.filter(VALID_LON_LAT_SQL).drop("geometry"))


def get_bbox_centres(features: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``id``, ``lon``, ``lat`` and the given columns for each unique feature with a bounding box centre."""
    return deduplicate_by_id(
        with_bbox_centre(features.filter(has_centre(features))), "lon", "lat", *columns
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_source_labels(df: DataFrame, **labels: str | int) -> DataFrame:
    """Prepend literal columns that identify the source of the rows."""
    return df.drop(*labels).select(
        *(lit(value).alias(name) for name, value in labels.items()), "*"
    )


def union_by_theme(
    datasets: Mapping[Dataset, DataFrame],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``transform`` to each dataset and union the results, labelled with their ``theme``."""
    return union_by_name(
        with_source_labels(transform(df), theme=dataset.theme)
        for dataset, df in datasets.items()
    )


def geometry_bytes() -> Column:
    """Return the size of a row's WKB geometry in bytes, or null if the geometry is null."""
    return length("geometry").alias("geometry_bytes")


def size_aggregates() -> list[Column]:
    """Return the ``row_count`` and ``geometry_bytes`` aggregates for a set of features."""
    total_bytes = coalesce(F.sum(length("geometry")), lit(0))
    return [count("*").alias("row_count"), total_bytes.alias("geometry_bytes")]
