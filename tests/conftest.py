"""Shared fixtures: one local Spark session and the folder of test tables.

The test tables live in the folder named by the environment variable
``TEST_DATA_DIR`` (holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``).
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from bizlens.session import build_session

    # Tests run on one machine, so a local scratch folder stands in for the
    # cluster's shared checkpoint folder when none is configured.
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[*]", "bizlens-tests", shuffle_partitions=8,
                            extra_conf={"spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", session.sparkContext.getCheckpointDir())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
