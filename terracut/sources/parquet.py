"""Writing datasets as zstd Parquet."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from terracut.model import Dataset
from terracut.session import Item, Result, run_concurrently, session_settings
from terracut.sources.folders import (
    Location,
    OwnedPath,
    any_within,
    child,
    exists,
    join,
    rename,
    unique_name,
)

# Compression codec and target size for data files.
COMPRESSION = "zstd"
TARGET_FILE_BYTES = 512 * 1024 * 1024

# Spark's default is the deprecated INT96, which has no statistics and changes the files' schema.
STANDARD_TIMESTAMPS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Hidden sibling folder that holds backups of replaced outputs.
REPLACED_FOLDER = ".replaced"


@dataclass(frozen=True)
class Output:
    """A job output: its name, its location and a function that reads it back."""

    name: str
    location: str
    read: Callable[[], DataFrame] = field(repr=False, compare=False)


def write_files(
    rows: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a DataFrame as Parquet to a folder that must not already exist."""
    with session_settings(rows.sparkSession, STANDARD_TIMESTAMPS):
        rows.write.parquet(
            location, partitionBy=list(partition_by) or None, compression=COMPRESSION
        )


class StagedOutput:
    """Output for ``<folder>/<name>``, staged in a hidden sibling folder that readers and crawlers ignore.

    With ``as_text``, the DataFrame's single column is written as lines of text instead of Parquet.
    """

    def __init__(
        self,
        rows: DataFrame,
        folder: Location,
        name: str,
        partition_by: Sequence[str] = (),
        as_text: bool = False,
    ):
        spark = rows.sparkSession
        location = child(folder, name)
        if exists(spark, location) and any_within(spark, rows.inputFiles(), location):
            raise ValueError(
                f"{location} can't be replaced, because the new rows are read from it"
            )
        self._spark, self._folder = spark, folder
        data_format = "text" if as_text else "parquet"
        self._output = Output(
            name, location, lambda: spark.read.load(location, data_format, rows.schema)
        )
        self._hidden = OwnedPath(spark, folder, ".draft")
        try:
            if as_text:
                rows.write.text(self._hidden.location)
            else:
                write_files(rows, self._hidden.location, partition_by)
        except Exception:
            self.discard()
            raise

    def discard(self) -> None:
        self._hidden.remove()

    def swap_in(self) -> Output:
        """Move the staged output to its final location, backing up any existing output in ``.replaced``."""
        if exists(self._spark, self._output.location):
            backup_location = join(
                self._folder, REPLACED_FOLDER, unique_name(self._output.name)
            )
            rename(self._spark, self._output.location, backup_location)
        self._hidden.move_to(self._output.location)
        return self._output


def write_parquet(
    rows: DataFrame, folder: Location, name: str, partition_by: Sequence[str] = ()
) -> Output:
    """Write Parquet to ``<folder>/<name>``. Any existing output stays readable until the write completes."""
    return StagedOutput(rows, folder, name, partition_by).swap_in()


def write_concurrently(
    spark: SparkSession, write_fn: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run writes concurrently. Session settings span all writes, so that one can't reset them during another."""
    with session_settings(spark, STANDARD_TIMESTAMPS):
        return run_concurrently(spark, write_fn, items)


def write_datasets(
    datasets: Mapping[Dataset, DataFrame],
    folder: Location,
    partition_by: Sequence[str] = (),
) -> dict[Dataset, DataFrame]:
    """Write datasets concurrently, each under its extract name, and read them back."""
    spark = next(iter(datasets.values())).sparkSession

    def write_dataset(dataset: Dataset) -> DataFrame:
        return write_parquet(
            datasets[dataset], folder, dataset.file_name, partition_by
        ).read()

    return write_concurrently(spark, write_dataset, datasets)


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total input size from plan statistics. Spark treats a source of unknown size as very large."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def coalesce_to_target_size(
    rows: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Coalesce partitions, without a shuffle, so that each task writes about ``target_bytes``.

    The output is assumed to be as large as the source files. If there is too little data for one
    full file per core, smaller files are written to preserve parallelism.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(
        min(
            max(math.ceil(_estimate_source_bytes(rows) / target_bytes), num_cores),
            2**31 - 1,
        )
    )
