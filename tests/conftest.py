"""Shared Spark session and test-data folders.

TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os

import pytest

from tourneycast.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = build_session("local[8]", "tourneycast-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(ckpt),
        "spark.tourneycast.output.dir": str(tmp_path_factory.mktemp("outputs")),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
