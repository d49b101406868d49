"""Export feature tables flattened for tools without nested type support, or unioned into one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat_ws, get, lit, try_element_at

from terracut.functions.attributes import primary_category, primary_name
from terracut.functions.boxes import in_region
from terracut.functions.points import with_point_coordinates
from terracut.model import DEFAULT_REGION, Region
from terracut.operators.features import geometry_bytes, union_by_theme
from terracut.sources.folders import Location
from terracut.sources.parquet import write_parquet
from terracut.sources.scratch import scratch_folder
from terracut.sources.tables import read_features, read_table


def to_flat_places(places: DataFrame, language: str = "fr") -> DataFrame:
    """Flatten places to scalar columns. ``local_name`` is the name in ``language``, falling back to the primary name."""
    return with_point_coordinates(places).select(
        "id",
        primary_name(),
        coalesce(try_element_at("names.common", lit(language)), "names.primary").alias(
            "local_name"
        ),
        primary_category(),
        concat_ws("|", "categories.alternate").alias("alternates"),
        get("addresses.locality", 0).alias("locality"),
        "confidence",
        "lon",
        "lat",
    )


def flatten_places(
    spark: SparkSession, data_dir: Location, *, output: Location | None = None
) -> DataFrame:
    """Write the places as a flat table with French names, and return it."""
    flat_places = to_flat_places(read_table(spark, data_dir, "places"))
    return write_parquet(
        flat_places, output or scratch_folder(spark, "exports"), "places_flat.parquet"
    ).read()


def union_features(
    spark: SparkSession,
    data_dir: Location,
    *,
    region: Region = DEFAULT_REGION,
    output: Location | None = None,
) -> DataFrame:
    """Write the region's features as one table with the columns of all themes, and return selected columns."""
    features = union_by_theme(
        read_features(spark, data_dir), lambda df: in_region(df, region)
    )
    table = write_parquet(
        features, output or scratch_folder(spark, "exports"), "features.parquet"
    ).read()
    return table.select(
        "theme", "id", geometry_bytes(), primary_name(), "height", "admin_level"
    )
