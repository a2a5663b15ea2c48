import os
import tempfile

import pytest

from cinelytics.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    return build_session(master="local[8]", shuffle_partitions=8,
                         checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def sf1():
    return os.path.join(DATA_DIR, "sf0.1")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(DATA_DIR, "odd")
