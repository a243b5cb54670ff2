"""Jobs that serve logged access requests from the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickwarden.operators import access
from tickwarden.sources.tables import read_table, read_tables


def read_requests(spark: SparkSession, data_dir: str, *api_names: str) -> DataFrame:
    """Read the access requests for the given APIs."""
    return read_table(spark, data_dir, "access_requests").filter(
        col("api_name").isin(*api_names)
    )


def get_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve point lookups of the spot bar and both futures legs at an exact timestamp."""
    bar_tables = read_tables(spark, data_dir, "spot_bars", "futures_bars")
    return access.get_price(read_requests(spark, data_dir, "get_price"), *bar_tables)


def get_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve as-of lookups of the latest option chain snapshot that is at most five minutes old."""
    quotes = read_table(spark, data_dir, "option_quotes")
    return access.get_signals(read_requests(spark, data_dir, "get_signals"), quotes)


def get_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spot closes, volumes and returns over each request's 30-minute lookback window."""
    spot = read_table(spark, data_dir, "spot_bars")
    return access.get_features(read_requests(spark, data_dir, "get_features"), spot)


def get_features_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join spot, near-month futures and volatility to requested timestamps, null if unmatched."""
    tables = read_tables(spark, data_dir, "spot_bars", "futures_bars", "vol_index")
    return access.get_features_batch(
        read_requests(spark, data_dir, "get_features_batch"), *tables
    )


def get_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all option quotes for each request's symbol and date range."""
    quotes = read_table(spark, data_dir, "option_quotes")
    return access.get_range(read_requests(spark, data_dir, "get_range"), quotes)


def cross_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every symbol's option chain and spot close at 10:15 each day."""
    return access.get_cross_section(
        *read_tables(spark, data_dir, "spot_bars", "option_quotes")
    )


def first_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 spot timestamps per symbol, as requested by the access benchmarks."""
    return access.get_first_timestamps(read_table(spark, data_dir, "spot_bars"))


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify empty price lookups by cause: invalid request, closed market or feed gap."""
    requests = read_requests(spark, data_dir, "get_price", "get_features_batch")
    tables = read_tables(spark, data_dir, "spot_bars", "trading_calendar")
    return access.request_outcomes(requests, *tables)
