"""Shared SparkSession and input data fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.dirty_tables import write_dirty_tables
from tickwarden.operators.crowding import MAX_GROUP_ROWS_KEY
from tickwarden.session import build_session

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with DST. Results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to realistic, mostly clean tables with typical data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables with frequent, overlapping data quality issues and return their path."""
    return write_dirty_tables(tmp_path_factory.mktemp("dirty"), seed=1)


@pytest.fixture
def tiny_groups(spark: SparkSession) -> Iterator[int]:
    """Lower the group size limit so the test data exercises the code paths for skewed keys."""
    max_group_rows = 30
    spark.conf.set(MAX_GROUP_ROWS_KEY, str(max_group_rows))
    yield max_group_rows
    spark.conf.unset(MAX_GROUP_ROWS_KEY)
