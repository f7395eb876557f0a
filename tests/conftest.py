"""Shared fixture: one local Spark session for all tests."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from fleetledger.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[4]",
        app_name="fleetledger-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetledger-ckpt-"))
    yield session
    session.stop()
