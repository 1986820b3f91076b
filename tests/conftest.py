"""Shared fixtures: one local Spark session and the folders of the test tables.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01 and sf0.1 (and ``odd``,
a small copy with nulls, repeated rows and repeated keys, next to them).
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from jobtrail.session import local_session

    session = local_session(cores=4, shuffle_partitions=4, app="jobtrail-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="jobtrail-test-ckpt-"))
    session.conf.set("jobtrail.output.dir", tempfile.mkdtemp(prefix="jobtrail-test-out-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path
