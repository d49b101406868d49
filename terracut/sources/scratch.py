"""Storing intermediate results in the cluster's shared folder, so that they survive executor loss.

``checkpoint`` is the cheaper way to avoid recomputation, and preserves partitioning and order.
``materialize`` writes a table instead, which gives the optimizer accurate size statistics. Use it for
the small side of a join, and in loops, where size estimates would otherwise grow without bound.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import time
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from terracut.sources.folders import join, unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

OBSERVATION_TIMEOUT_S = 10


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. In local mode only, default to a temp folder deleted on exit."""
    context = spark.sparkContext
    if (
        folder := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or context.getCheckpointDir()
    ):
        return folder
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="terracut-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return join(shared_folder(spark), "terracut", unique_name(label))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame and truncate its lineage with a reliable checkpoint."""
    context = rows.sparkSession.sparkContext
    folder = shared_folder(rows.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame as a Parquet table in the shared folder, and read it back."""
    spark = rows.sparkSession
    location = scratch_folder(spark, "step")
    rows.write.parquet(location, compression="zstd")
    return spark.read.schema(rows.schema).parquet(location)


def store_with_metrics(
    store_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Store a DataFrame with ``checkpoint`` or ``materialize``, collecting small aggregate metrics in the same pass."""
    observation = Observation()
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    stored_df = store_fn(rows.observe(observation, *agg_exprs))
    deadline = time.monotonic() + OBSERVATION_TIMEOUT_S
    # Poll with a timeout: Spark's event queue may drop the observation, and ``get`` would then block forever.
    while time.monotonic() < deadline:
        if observation._jo.future().isCompleted():
            return stored_df, observation.get
        time.sleep(0.002)
    return stored_df, stored_df.agg(*agg_exprs).first().asDict()
