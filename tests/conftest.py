"""Shared fixtures: one local Spark session and the folder of stored tables."""

from __future__ import annotations

import os

import pytest

from tidemark.session import market_session


@pytest.fixture(scope="session")
def spark():
    session = market_session("local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """The small table set with extra nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")
