import os

import pytest

from ledgerline.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="ledgerline-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir):
    return os.path.join(data_dir, "sf0.001")
