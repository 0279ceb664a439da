"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from paystream.session import build_session

    session = build_session("local[8]", app_name="paystream-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paystream-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="paystream-test-")


@pytest.fixture(scope="session")
def small_tables():
    from support import tables_dir

    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_tables():
    """The small damaged copy of the tables (nulls, repeated rows and keys), when present."""
    from support import tables_dir

    folder = tables_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no damaged table copy next to the scale folders")
    return folder
