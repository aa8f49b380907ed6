import os
import tempfile

import pytest

from tarmac.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("tarmac-tests", cores="4", partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-test-"))
    yield session


@pytest.fixture(scope="session")
def tables():
    """Folder of the sf0.01 tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables():
    """Folder of the small tables with nulls, repeats and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
