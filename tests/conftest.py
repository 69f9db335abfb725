import os

import pytest

from courtside.session import build_session
from tests.rows import create_group_limit_session

# Tuned for small test datasets, where compilation takes longer than execution.
_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.default.parallelism": "3",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", _SETTINGS)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def split_spark(spark):
    """Return a session with size limits low enough to split every group."""
    return create_group_limit_session(spark, max_group_rows=4)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
