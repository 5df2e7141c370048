"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from starmart.session import build_session
from starmart.sources.files import java_class
from tests import odd_data
from tests.settings import LARGE_INPUT_CONF, NON_DEFAULT_CONF, session_settings

LOSSES = 20


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override session settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def as_if_large(configure) -> None:
    configure(LARGE_INPUT_CONF)


@pytest.fixture
def unusual_session(configure) -> None:
    configure(NON_DEFAULT_CONF)


@pytest.fixture
def unreliable_executor(spark):
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = java_class(spark, "org.apache.spark.SparkEnv").get()
    stop_event = Event()

    def drop_shuffle_output():
        for _ in range(LOSSES):
            if not stop_event.wait(0.2):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = Thread(target=drop_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return odd_data.write_tables(
        tmp_path_factory.mktemp("odd"), odd_data.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return odd_data.write_tables(tmp_path_factory.mktemp("empty"), {})
