"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from consultflow.session import local_session


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="consultflow-checkpoint-")
    session = local_session(cores=8, shuffle_partitions=8, checkpoint_dir=checkpoint)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="consultflow-test-")
