"""Shared fixtures: one local session for the whole test run, and the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from flowcut.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        "flowcut-tests",
        {"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flowcut-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return os.path.join(data_root, "sf0.01")
