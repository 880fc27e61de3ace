"""Shared fixtures: one local Spark session and the folder holding the sample table sets."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from custody_analytics.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4, app_name="custody-analytics-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(value)


@pytest.fixture()
def scratch() -> Path:
    """A fresh scratch folder for one test."""
    return Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
