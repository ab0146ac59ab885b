"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from ledgerline.session import build_session

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[4]",
        app="ledgerline-tests",
        shuffle_partitions=4,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        **{"spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_folder() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_folder() -> str:
    return data_dir("odd")
