import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import LARGE_DATA_SETTINGS, tiny_size_limits
from tillwise.session import build_session, temporary_settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a SparkSession in a time zone far from UTC, since results must not depend on the session time zone."""
    session = build_session(
        "tillwise-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Tuned for running thousands of tiny queries.
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the code paths used for large datasets."""
    with tiny_size_limits(), temporary_settings(spark, LARGE_DATA_SETTINGS):
        yield
