"""Cross-market comparisons of raw price changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.operators import chain, deltas
from tickwarden.sources.tables import read_feeds, read_table, read_tables


def spot_futures_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the bar-to-bar price changes of spot and near-month futures."""
    return deltas.join_spot_futures_deltas(
        *read_tables(spark, data_dir, "spot_bars", "futures_bars")
    )


def synthetic_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the underlying's price change per chain snapshot as the median across strikes."""
    synthetic_deltas = chain.compute_synthetic_delta(
        read_table(spark, data_dir, "option_quotes")
    )
    return synthetic_deltas.withColumn("delta_o", F.round("delta_o", 4))


def classify_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify spot spikes of over 50 points by whether futures and options moved with them."""
    spot, futures, quotes = read_feeds(spark, data_dir).values()
    return deltas.classify_spikes(spot, futures, chain.compute_synthetic_delta(quotes))


def attribute_spikes_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute spikes over 5- and 15-minute horizons to the market that moved in isolation."""
    return deltas.attribute_spikes(*read_feeds(spark, data_dir).values())
