"""Shared fixtures: one local session and the folder of source tables."""

from __future__ import annotations

import os

import pytest

from precinct.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("precinct-tests", master="local[4]", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and the odd-rows copy."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")
