import os

import pytest

from ratecast import build_session
from ratecast.operators.skew import MIN_HOT_ROWS
from tests import odd_tables
from tests.support import setting


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return odd_tables.write_all_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def split_hot_keys(spark):
    """Force the skew-handling path for hot keys, even on small test tables."""
    with setting(spark, MIN_HOT_ROWS, "0"):
        yield


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Run against the sample tables with default settings and the edge-case tables with hot-key splitting forced."""
    if request.param == "odd":
        request.getfixturevalue("split_hot_keys")
    return request.getfixturevalue(f"{request.param}_dir")
