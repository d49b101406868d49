"""Incrementally extract and load a region as a release's files arrive."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from terracut.functions.boxes import in_region
from terracut.model import DEFAULT_REGION, Dataset, Region
from terracut.session import session_settings
from terracut.sources.folders import exists
from terracut.sources.parquet import COMPRESSION, STANDARD_TIMESTAMPS
from terracut.sources.release import with_dataset_columns
from terracut.sources.warehouse import Warehouse, with_ingestion_time
from terracut.streaming.arrivals import FileStreamConfig


def start_extract(
    warehouse: Warehouse,
    stream_config: FileStreamConfig,
    dataset: Dataset,
    schema: StructType | str,
    region: Region = DEFAULT_REGION,
) -> StreamingQuery:
    """Append the region's rows from each new file to the table ``<theme>_<type>``, exactly once.

    The query is stateless and needs no shuffle. The sink's commit log hides files from incomplete
    batches. A session that has already read the table must refresh it to see new rows.
    """
    spark = warehouse.spark
    database = warehouse.database.ensure(warehouse.location)
    if stream_config.last_batch(spark) >= 0 and not exists(
        spark, warehouse.folder(dataset.name)
    ):
        raise ValueError(
            f"{stream_config.checkpoint} has finished batches, but there is no table {dataset.name}"
        )
    region_df = with_ingestion_time(
        with_dataset_columns(
            in_region(stream_config.read(spark, schema), region), dataset
        )
    )
    with session_settings(spark, STANDARD_TIMESTAMPS):
        return stream_config.writer(region_df).toTable(
            database.identifier(dataset.name),
            "parquet",
            path=warehouse.folder(dataset.name),
            compression=COMPRESSION,
        )
