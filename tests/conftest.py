"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from tickweave.session import build_session
    scratch = tempfile.mkdtemp(prefix="tickweave-tests-")
    session = build_session("tickweave-tests", master="local[*]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "ckpt"),
                                   "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="tickweave-case-")
