"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest
from pyspark import cloudpickle

from tests import odd_data, support
from tests.support import AS_ON_A_CLUSTER, settings
from touchloom.session import build_session

# Some helpers run inside model clients, on executors that cannot import the tests.
cloudpickle.register_pickle_by_value(support)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_on_a_cluster(spark):
    with settings(spark, AS_ON_A_CLUSTER):
        yield


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> str:
    return odd_data.write(tmp_path_factory.mktemp("odd"), odd_data.tables())


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    return odd_data.write(tmp_path_factory.mktemp("empty"), {})
