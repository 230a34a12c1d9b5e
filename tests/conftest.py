"""Shared fixtures: one local Spark session and the sample table folders.

The folder holding the sample databases (sf0.001, sf0.01, sf0.1) comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from sanatorio.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="sanatorio-test-ckpt-")
    session = build_session(
        master="local[4]", app_name="sanatorio-tests", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g",
               "spark.sql.autoBroadcastJoinThreshold": "-1"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_db(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_db(data_root) -> str:
    return os.path.join(data_root, "sf0.01")
