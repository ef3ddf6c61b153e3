"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import tempfile

import pytest
from datadirs import data_dir

from quire.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]",
        app_name="quire-tests",
        shuffle_partitions=8,
        conf={"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quire-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_dir("sf0.01")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="quire-test-")
