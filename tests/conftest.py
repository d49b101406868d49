"""Shared fixtures: the Spark session and the data directories used to test the named queries."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from terracut.session import create_session
from terracut.sources.catalog import Database
from terracut.sources.folders import OwnedPath, unique_name
from terracut.sources.warehouse import Warehouse
from tests.support.awkward_data import write_edge_case_tables, write_tables

# Each entry is a directory in TEST_DATA_DIR, "empty", or "awkward" (edge cases) with an optional seed, e.g. "awkward:7".
DATA_FOLDERS = os.environ.get("TEST_FOLDERS", "awkward,sf0.01").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session", params=DATA_FOLDERS)
def data_dir(request, tmp_path_factory) -> str:
    name, _, seed = request.param.partition(":")
    if name == "awkward":
        return write_edge_case_tables(tmp_path_factory.mktemp(name), int(seed or 1))
    if name == "empty":
        return write_tables(tmp_path_factory.mktemp(name))
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(Database(spark, unique_name("test")), tmp_path / "warehouse")


@pytest.fixture
def restart(spark, monkeypatch):
    """Return a function that reopens a warehouse with an empty catalog and no in-memory record of prior writes."""

    def simulate_restart(original: Warehouse) -> Warehouse:
        monkeypatch.setattr(OwnedPath, "_made", {})
        session = spark._jvm.org.apache.spark.sql.classic.SparkSession(
            spark._jsc.sc(), {}
        )
        return Warehouse(
            Database(SparkSession(spark.sparkContext, session), original.database.name),
            original.location,
        )

    return simulate_restart
