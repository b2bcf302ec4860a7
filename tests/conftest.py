import os

import pytest

from terrace.session import local_session


def pytest_configure(config):
    config.addinivalue_line("markers", "slow: runs over a larger scale factor")


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def spark():
    s = local_session("terrace-tests", cores="*", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s
