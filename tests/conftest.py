import os
import tempfile

import pytest

from orderlake.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="orderlake-tests-", dir="/tmp")
    session = local_session(scratch, cores=8, shuffle_partitions=8, app_name="orderlake-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
