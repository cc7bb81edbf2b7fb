import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _build_session():
    from tempora.session import build_session
    return build_session("local[*]", shuffle_partitions=8, app="tempora-tests")


@pytest.fixture(scope="session")
def spark():
    session = _build_session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
