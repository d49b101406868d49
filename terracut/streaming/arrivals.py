"""Source, trigger and checkpoint configuration for jobs that stream Parquet files from a landing folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from terracut.sources.folders import Location, exists, join, list_names
from terracut.sources.history import TableSnapshot


@dataclass(frozen=True)
class FileStreamConfig:
    """A streaming job's landing folder and checkpoint location, both on shared cluster storage.

    With a trigger ``interval`` such as '1 minute', the job keeps running and polls for new files at that interval.
    """

    landing: Location
    checkpoint: Location
    max_files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        reader = spark.readStream.schema(schema).options(
            pathGlobFilter="*.parquet", recursiveFileLookup=True
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(str(self.landing))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.option(
            "checkpointLocation", str(self.checkpoint)
        ).trigger(**trigger)

    def last_batch(self, spark: SparkSession) -> int:
        """Return the ID of the last batch committed to the checkpoint, or -1 if there is none."""
        commits_dir = join(self.checkpoint, "commits")
        return (
            max(map(int, list_names(spark, commits_dir)), default=-1)
            if exists(spark, commits_dir)
            else -1
        )

    def require_in_step(
        self, spark: SparkSession, snapshot: TableSnapshot | None
    ) -> None:
        """Raise ValueError if the table is missing committed batches or has batches from another checkpoint."""
        checkpoint_batch = self.last_batch(spark)
        table_batch = snapshot.batch if snapshot else -1
        was_interrupted = table_batch == checkpoint_batch + 1 and exists(
            spark, join(self.checkpoint, "offsets", str(table_batch))
        )
        if table_batch != checkpoint_batch and not was_interrupted:
            raise ValueError(
                f"{self.checkpoint} has finished {checkpoint_batch + 1} batches, but its table has {table_batch + 1}"
            )
