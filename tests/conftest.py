import os
from pathlib import Path

import pytest

from statloom.session import build_session
from tests.awkward import write_edge_case_dataset
from tests.support import Dataset


def get_test_data_dir():
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "Set TEST_DATA_DIR to the folder with sf0.001 and sf0.01."
    )


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="comma-separated table folders for all job tests, under TEST_DATA_DIR or absolute, or 'awkward'",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        default = (
            "awkward,sf0.01"
            if metafunc.definition.get_closest_marker("quality")
            else "awkward"
        )
        datasets = metafunc.config.getoption("--tables", None) or default
        metafunc.parametrize("data", datasets.split(","), indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small(spark):
    """Return the smallest dataset, used to test job output and resume behavior."""
    return Dataset(spark, Path(get_test_data_dir(), "sf0.001"))


@pytest.fixture(scope="session")
def awkward(spark, small, tmp_path_factory):
    """Return the smallest dataset with injected nulls, non-finite values, padding, duplicates and skewed keys."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(Path(small.path), data_dir)
    return Dataset(spark, data_dir)


@pytest.fixture
def data(request, spark):
    """Return the dataset selected by the test's parametrization."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward")
    return Dataset(spark, Path(get_test_data_dir(), request.param))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs exercise the same code paths as large tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
