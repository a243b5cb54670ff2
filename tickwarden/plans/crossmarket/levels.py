"""Cross-market comparisons of raw price levels."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickwarden.concurrency import run_concurrently
from tickwarden.operators import basis, chain, chain_profile, feed_profile, parity
from tickwarden.sources.tables import read_markets, read_table, read_tables
from tickwarden.storage.formats import write_csv
from tickwarden.storage.scratch import new_scratch_path, stage


def pair_calls_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join calls to puts with the same strike and expiry, and compute the synthetic future."""
    return chain.pair_calls_puts(read_table(spark, data_dir, "option_quotes"))


def parity_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost-of-carry and put-call parity errors for every strike and snapshot."""
    return parity.compute_parity_errors(read_markets(spark, data_dir))


def export_isolated_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find minutes where only spot or only futures is mispriced, and write one CSV per market."""
    anomalies = stage(parity.find_isolated_bars(read_markets(spark, data_dir)))
    out_dir = out_dir or new_scratch_path(spark, "exports")

    def export_market(market: str) -> None:
        write_csv(
            anomalies.filter(col("market") == market), f"{out_dir}/isolated_{market}"
        )

    run_concurrently(
        spark, *[partial(export_market, market) for market in parity.BAR_MARKETS]
    )
    return anomalies


def export_isolated_options(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find strikes with large parity errors while spot and futures agree, and write them to CSV."""
    anomalies = stage(parity.isolated_options(read_markets(spark, data_dir)))
    out_dir = out_dir or new_scratch_path(spark, "exports")
    write_csv(anomalies, f"{out_dir}/isolated_options")
    return anomalies


def basis_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes where the spot-futures basis is an outlier relative to the symbol's history."""
    return basis.basis_stability(
        *read_tables(spark, data_dir, "spot_bars", "futures_bars")
    )


def intrinsic_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find options priced more than two percent below their intrinsic value."""
    quotes, spot = read_tables(spark, data_dir, "option_quotes", "spot_bars")
    return chain_profile.intrinsic_violations(quotes, spot)


def timestamp_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each symbol's spot and futures feeds cover the same timestamps."""
    return feed_profile.check_timestamp_sync(
        *read_tables(spark, data_dir, "spot_bars", "futures_bars")
    )
