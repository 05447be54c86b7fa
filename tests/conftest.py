import os
import tempfile

import pytest

from cyclefloor.session import local_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="cyclefloor-tests-")
    yield local_session(cores=4, shuffle_partitions=4, app="cyclefloor-tests", checkpoint_dir=folder)


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir):
    """The small table set with nulls, repeated rows and repeated keys, next to the others."""
    path = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd table set")
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cyclefloor-test-")
