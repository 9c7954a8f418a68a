import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import write_edge_case_tables
from tests.support.builders import write_tables
from triplint import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session in a time zone with DST to expose any dependence on the session time zone."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Reduce compilation, class loading and file creation overhead, which dominates thousands of tiny jobs.
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_sample() -> str:
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a dataset with enough realistic trips to train and test a model."""
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(
        tmp_path_factory.mktemp("awkward"), yearless_names=True
    )


@pytest.fixture(scope="session")
def awkward_with_years(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(
        tmp_path_factory.mktemp("awkward"), yearless_names=False
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
