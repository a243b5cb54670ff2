"""Data quality checks for raw option quotes."""

from pyspark.sql import DataFrame, SparkSession

from tickwarden.operators import chain_profile
from tickwarden.sources.tables import read_table


def snapshot_off_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots that are not aligned to a five-minute boundary."""
    return chain_profile.find_off_grid_snapshots(
        read_table(spark, data_dir, "option_quotes")
    )


def chain_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strikes that do not have exactly two rows in a snapshot."""
    return chain_profile.find_incomplete_strikes(
        read_table(spark, data_dir, "option_quotes")
    )


def invalid_option_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes with an invalid strike or side."""
    return chain_profile.find_invalid_option_contracts(
        read_table(spark, data_dir, "option_quotes")
    )


def iv_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero, high and extreme implied volatilities per symbol, expiry and day."""
    return chain_profile.profile_iv(read_table(spark, data_dir, "option_quotes"))
