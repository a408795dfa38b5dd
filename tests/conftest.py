"""Shared fixtures: one local Spark session and the test data folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.  The session runs in a time zone
with daylight-saving changes, so any accidental zone conversion of the
wall-clock punch times shows up as a wrong result.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests.edge_tables import edge_tables


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[8]")
        .appName("timeclock-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session


@pytest.fixture(scope="session")
def edge(spark):
    return edge_tables(spark)


@pytest.fixture()
def out_dir(tmp_path) -> str:
    return str(tmp_path)
