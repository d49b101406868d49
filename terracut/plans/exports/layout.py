"""Spatially partition and cluster features so that queries on a small area can skip most files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    input_file_name,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)

from terracut.functions.boxes import (
    BBOX_FIELDS,
    get_bbox_fields,
    extent_aggregates,
    in_region,
    with_bbox_centre,
)
from terracut.functions.tiles import with_hilbert_index, with_tile
from terracut.model import BUILDINGS, DEFAULT_REGION, Region
from terracut.sources.folders import Location, join
from terracut.sources.parquet import write_parquet
from terracut.sources.scratch import scratch_folder
from terracut.sources.tables import read_table, table_location
from terracut.sources.warehouse import Warehouse, create_warehouse

TILE_COLUMNS = ["tile_x", "tile_y"]
TILES_FOLDER, INDEX_FOLDER = "tiles", "index"

DEFAULT_CLUSTER_FILES = 16


def write_tiles(features: DataFrame, output: Location, zoom: int = 5) -> DataFrame:
    """Write features partitioned by map tile, then write and return an index of tile row counts and extents.

    Each feature is assigned to the tile containing its centre, or to (-1, -1) if it has none.
    Rebalancing splits skewed tiles across tasks and writes each small tile as a single file.
    """
    tiled = with_tile(with_bbox_centre(features), zoom).select(
        *features.columns, *TILE_COLUMNS
    )
    stored = write_parquet(
        tiled.hint("rebalance", *TILE_COLUMNS), output, TILES_FOLDER, TILE_COLUMNS
    ).read()
    index = stored.groupBy(TILE_COLUMNS).agg(
        count("*").alias("row_count"), *extent_aggregates(get_bbox_fields(features))
    )
    return write_parquet(index, output, INDEX_FOLDER).read()


def read_tiles(spark: SparkSession, output: Location, region: Region) -> DataFrame:
    """Read a region's features from a tiled extract, using the index for partition pruning."""
    index = spark.read.parquet(join(output, INDEX_FOLDER)).withColumn(
        "bbox", struct(*BBOX_FIELDS)
    )
    tiles = spark.read.parquet(join(output, TILES_FOLDER))
    return (
        in_region(tiles, region)
        .join(in_region(index, region), TILE_COLUMNS, "semi")
        .drop(*TILE_COLUMNS)
    )


def recluster(warehouse: Warehouse, table_name: str, num_files: int) -> DataFrame:
    """Rewrite a table as evenly sized, spatially clustered files in one shuffle. It stays readable throughout.

    Rows are range-partitioned by Hilbert index with sampled boundaries, so files cover less area
    where the data is dense. A row's scan position, which is stable across task retries, breaks
    ties so that even duplicates of one feature can be split across partitions.
    """
    table = warehouse.table(table_name)
    keyed = with_hilbert_index(with_bbox_centre(table), "_curve").withColumn(
        "_place", monotonically_increasing_id()
    )
    clustered = keyed.repartitionByRange(
        num_files, "_curve", "_place"
    ).sortWithinPartitions("_curve")
    return warehouse.replace(
        table_name, clustered.select(table.columns), target_bytes=None
    )


def write_tiled_extract(
    spark: SparkSession,
    data_dir: Location,
    *,
    region: Region = DEFAULT_REGION,
    output: Location | None = None,
) -> DataFrame:
    """Write the region's buildings partitioned by map tile and return the tile index."""
    buildings = in_region(read_table(spark, data_dir, "buildings"), region)
    return write_tiles(buildings, output or scratch_folder(spark, "tiled"))


def cluster_table(
    spark: SparkSession, data_dir: Location, *, output: Location | None = None
) -> DataFrame:
    """Rewrite the buildings table as 16 spatially clustered files and return each building's file number."""
    warehouse = create_warehouse(spark, output)
    warehouse.adopt(BUILDINGS.name, table_location(data_dir, "buildings"))
    table = recluster(warehouse, BUILDINGS.name, DEFAULT_CLUSTER_FILES)
    partition_id = regexp_extract(input_file_name(), r"/part-(\d+)[^/]*$", 1)
    return table.select("id", partition_id.cast("int").alias("file_no"))
