"""Shared fixtures: one local Spark session and the folder of input tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))

from quarry.session import build_session  # noqa: E402


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="quarry-tests-")
    session = build_session(app="quarry-tests", master="local[4]", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                                  "spark.sql.warehouse.dir": f"{scratch}/warehouse",
                                  "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
