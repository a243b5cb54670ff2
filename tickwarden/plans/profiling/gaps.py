"""Feed completeness checks against the trading calendar."""

from pyspark.sql import DataFrame, SparkSession

from tickwarden.functions.clock import MARKET_CLOSE_MINUTE
from tickwarden.operators import coverage
from tickwarden.operators.coverage import get_trading_sessions
from tickwarden.sources.tables import read_tables


def expected_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the minute grid for every session in each symbol's spot history, endpoints included."""
    spot, calendar = read_tables(spark, data_dir, "spot_bars", "trading_calendar")
    return coverage.generate_expected_timestamps(spot, get_trading_sessions(calendar))


def session_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spot feed's coverage of each session's minute grid."""
    spot, calendar = read_tables(spark, data_dir, "spot_bars", "trading_calendar")
    return coverage.compute_session_coverage(spot, get_trading_sessions(calendar))


def missing_candles_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find session minutes with no spot bar, including the closing minute."""
    spot, calendar = read_tables(spark, data_dir, "spot_bars", "trading_calendar")
    return coverage.find_missing_candles(spot, get_trading_sessions(calendar))


def missing_candles_futures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find session minutes with no futures bar. No futures bar is expected at the regular close."""
    futures, calendar = read_tables(spark, data_dir, "futures_bars", "trading_calendar")
    sessions = get_trading_sessions(calendar, before_minute=MARKET_CLOSE_MINUTE)
    return coverage.find_missing_candles(futures, sessions)


def fill_missing_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous one-minute spot series by filling gaps with flat bars."""
    spot, calendar = read_tables(spark, data_dir, "spot_bars", "trading_calendar")
    return coverage.fill_missing_candles(
        spot, get_trading_sessions(calendar, include_end=False)
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group missing minutes into outages and report whether the other bar feed stayed up."""
    *bar_tables, calendar = read_tables(
        spark, data_dir, "spot_bars", "futures_bars", "trading_calendar"
    )
    return coverage.feed_outages(
        *bar_tables, get_trading_sessions(calendar, include_end=False)
    )


def missing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five-minute slots with no option snapshot, along with the last snapshot before each."""
    quotes, calendar = read_tables(spark, data_dir, "option_quotes", "trading_calendar")
    return coverage.missing_snapshots(
        quotes, get_trading_sessions(calendar, include_end=False)
    )
