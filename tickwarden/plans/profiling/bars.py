"""Price checks and statistics for raw spot and futures bars."""

from pyspark.sql import DataFrame, SparkSession

from tickwarden.functions.prices import NEAR_MONTH_OHLC, PRICE_OHLC
from tickwarden.operators import bar_profile, resample, returns
from tickwarden.operators.frames import union_with_label
from tickwarden.sources.tables import read_table, read_tables


def bad_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spot bars with invalid prices and the rules they violate."""
    return bar_profile.bad_prices(read_table(spark, data_dir, "spot_bars"))


def return_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spot bars that moved more than 0.5 percent and flag those above 1 percent."""
    return returns.return_spikes(read_table(spark, data_dir, "spot_bars"))


def return_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each spot bar's absolute returns over 1, 2, 3 and 5 bars."""
    return returns.return_matrix(read_table(spark, data_dir, "spot_bars"))


def threshold_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moves reaching 0.5 and 1 percent per lookback period, to tune the spike threshold."""
    return returns.count_threshold_breaches(read_table(spark, data_dir, "spot_bars"))


def resample_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample spot bars to five minutes, labelled by end time to match the option snapshots."""
    return resample.resample(read_table(spark, data_dir, "spot_bars"))


def top_volatile_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most volatile five-minute bars per symbol and day."""
    return resample.top_volatile_bars(read_table(spark, data_dir, "spot_bars"))


def frozen_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of frozen bars in each symbol's spot and near-month futures feeds."""
    spot, futures = read_tables(spark, data_dir, "spot_bars", "futures_bars")
    stats_by_feed = {
        "spot": bar_profile.count_frozen_bars(spot, PRICE_OHLC),
        "futures": bar_profile.count_frozen_bars(futures, NEAR_MONTH_OHLC),
    }
    return union_with_label("feed", stats_by_feed)


def abnormal_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find futures bars where the closes of the two legs differ by more than five percent."""
    return bar_profile.find_abnormal_spreads(
        read_table(spark, data_dir, "futures_bars")
    )


def stale_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-month futures bars ending a run of five or more traded bars with no price change."""
    return bar_profile.find_stale_windows(read_table(spark, data_dir, "futures_bars"))


def futures_expiry_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find futures bars with suspect expiry dates, which would distort every cost-of-carry check."""
    return bar_profile.find_futures_expiry_errors(
        read_table(spark, data_dir, "futures_bars")
    )
