"""Fixtures for the edge-case corpora that every operator must handle."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import edge_case_rows, table, with_conflicting_columns
from tickwarden.storage.scratch import stage


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """Return edge-case documents with extra columns whose names conflict with operator columns."""
    return with_conflicting_columns(stage(table(spark, edge_case_rows())))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    """Return an empty corpus."""
    return stage(table(spark, []))
