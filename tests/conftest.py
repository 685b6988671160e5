import os
import tempfile

import pytest

from lanehouse.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", "lanehouse-tests", 8)
    if not s.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="lanehouse-ckpt-")
        s.sparkContext.setCheckpointDir(folder)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
