"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from growthlens.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="growthlens-test-", dir="/tmp")
    session = build_session(
        master="local[8]",
        shuffle_partitions=8,
        conf={"spark.sql.warehouse.dir": f"{scratch}/warehouse", "spark.driver.memory": "8g"},
    )
    ensure_checkpoint_dir(session, f"{scratch}/checkpoints")
    session.conf.set("growthlens.test.scratch", scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    # The small copy with nulls, repeated rows and repeated keys.
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch(spark) -> str:
    return tempfile.mkdtemp(prefix="case-", dir=spark.conf.get("growthlens.test.scratch"))
