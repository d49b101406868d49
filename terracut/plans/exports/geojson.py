"""Export features as newline-delimited GeoJSON (UTF-8, one Feature per line) for mapping tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get_json_object,
    lit,
    regexp_count,
    struct,
    substr,
    to_json,
    when,
    zeroifnull,
)

from terracut.functions.boxes import in_region
from terracut.functions.columns import with_struct_fields
from terracut.functions.geometry_text import as_geojson
from terracut.model import BUILDINGS, DEFAULT_REGION, Region
from terracut.sources.folders import Location
from terracut.sources.parquet import StagedOutput, Output
from terracut.sources.scratch import scratch_folder
from terracut.sources.tables import read_table

BUILDING_PROPERTIES = ("height", "num_floors", "class")


def _json_properties(features: DataFrame, columns: Sequence[str]) -> Column:
    """Build a struct of ``columns``, replacing NaN and infinity with null as JSON cannot represent them."""
    float_cols = {
        name for name, data_type in features.dtypes if data_type in ("float", "double")
    }
    return struct(
        *(
            (
                when(F.abs(name) < float("inf"), col(name)).alias(name)
                if name in float_cols
                else name
            )
            for name in columns
        )
    )


def write_geojson(
    features: DataFrame, properties: Sequence[str], folder: Location, name: str
) -> Output:
    """Write GeoJSON lines to ``<folder>/<name>``. Missing, empty or malformed geometry is written as null."""
    feature_struct = struct(
        lit("Feature").alias("type"),
        "id",
        _json_properties(features, properties).alias("properties"),
    )
    json_suffix = substr(to_json(feature_struct, {"ignoreNullFields": "false"}), lit(2))
    line = concat(
        lit('{"geometry":'),
        coalesce(as_geojson("geometry"), lit("null")),
        lit(","),
        json_suffix,
    )
    return StagedOutput(
        features.select(line.alias("feature")), folder, name, as_text=True
    ).swap_in()


def export_geojson(
    spark: SparkSession,
    data_dir: Location,
    *,
    region: Region = DEFAULT_REGION,
    output: Location | None = None,
) -> DataFrame:
    """Export the region's buildings and return each written line with its parsed values."""
    buildings = in_region(read_table(spark, data_dir, "buildings"), region)
    folder = output or scratch_folder(spark, "exports")
    lines = write_geojson(
        buildings, BUILDING_PROPERTIES, folder, f"{BUILDINGS.name}.geojsonl"
    ).read()
    properties_schema = buildings.select(*BUILDING_PROPERTIES).schema.simpleString()
    return with_struct_fields(
        lines,
        from_json(
            "feature", f"id string, geometry string, properties {properties_schema}"
        ),
    ).select(
        "id",
        get_json_object("geometry", "$.type").alias("geometry_type"),
        zeroifnull(regexp_count("geometry", lit(r"\[[-\d]"))).alias("position_count"),
        "properties.*",
        "feature",
    )
