"""Robust statistics and approximate aggregations over large tables."""

from pyspark.sql import DataFrame, SparkSession

from tickwarden.models import sigma_clip
from tickwarden.operators import chain_profile, parity
from tickwarden.sources.tables import read_table, read_tables


def basis_sigma_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily basis by iterative sigma clipping, so large errors cannot mask small ones."""
    return sigma_clip.basis_sigma_clip(
        *read_tables(spark, data_dir, "spot_bars", "futures_bars")
    )


def approx_parity_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate parity error quantiles per symbol to calibrate the parity check threshold."""
    futures, quotes = read_tables(spark, data_dir, "futures_bars", "option_quotes")
    return parity.compute_parity_error_quantiles(futures, quotes)


def approx_chain_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate symbol, contract and quote counts per day and expiry to size the option table."""
    return chain_profile.estimate_chain_cardinality(
        read_table(spark, data_dir, "option_quotes")
    )
