"""Shared fixtures: one local Spark session, the test tables and a DuckDB view set."""

from __future__ import annotations

import os
import tempfile

import pytest

from compare import data_root, duck_for
from tickwise.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickwise-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck(data_dir):
    return duck_for(data_dir)
