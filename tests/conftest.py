"""Shared fixtures for the Spark session and the input tables."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from merloom.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local Spark session that retries a failed task once."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            # Jobs on small inputs finish too quickly to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="module")
def side_by_side(request: pytest.FixtureRequest) -> Iterator[Callable]:
    """Run a function concurrently for each ``name`` parameter of the module's selected tests.

    Jobs on small inputs mostly wait between stages, so several take about as long as one.
    """
    items = (item for item in request.session.items if item.module is request.module)
    names = [item.callspec.params["name"] for item in items]
    pool = ThreadPoolExecutor(4)
    yield lambda function: {name: pool.submit(function, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def tables() -> made_up.Tables:
    """Return the rows of a small synthetic dataset with many edge cases."""
    return made_up.make_tables()


@pytest.fixture(scope="session")
def data_dir(tables: made_up.Tables, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write ``tables`` to a temporary directory and return its path."""
    return made_up.write(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture(scope="session")
def sample_data() -> str:
    """The folder that holds the larger sample collections sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]
