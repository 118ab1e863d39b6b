"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders.
"""

from __future__ import annotations

import os
import tempfile
import time

# Collected timestamps become naive datetimes in the process time zone.
os.environ["TZ"] = "UTC"
time.tzset()

import pytest

from quarry.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="quarry-test-")
    session = build_session(
        "quarry-tests",
        master="local[4]",
        shuffle_partitions=4,
        conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"), "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture()
def scratch(spark) -> str:
    """A new folder under the session's checkpoint root for one test."""
    from quarry.session import scratch_path

    return scratch_path(spark, "test")
