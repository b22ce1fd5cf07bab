"""Shared fixtures: one local Spark session and the folders of sheet tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from ledgerlake.session import local_session


def _data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return _data_root()


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sf_medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return str(data_root / "odd")


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8, app_name="ledgerlake-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-test-ckpt-"))
    yield session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="ledgerlake-test-")
