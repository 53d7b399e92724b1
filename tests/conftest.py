import os
import tempfile

import pytest

from canopy.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="canopy-ckpt-")
    session = build_session(app_name="canopy-tests", master="local[4]", shuffle_partitions=8,
                            checkpoint_dir=ckpt)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="canopy-run-")
