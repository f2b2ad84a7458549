import os
import shutil
import tempfile

import pytest

from gridlens.session import build_session


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="gridlens-tests-")
    session = build_session(master="local[4]", shuffle_partitions=8, conf={"spark.checkpoint.dir": os.path.join(work, "checkpoints")})
    yield session
    session.stop()
    shutil.rmtree(work, ignore_errors=True)


@pytest.fixture(scope="session")
def small_root() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return os.path.join(data_dir(), "odd")
