"""Data quality checks and profiling for raw option quotes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    minute,
    when,
    xxhash64,
)

from tickwarden.functions import checks
from tickwarden.functions.prices import is_call, is_call_or_put, is_put
from tickwarden.operators.chain import STRIKE_TS_KEYS
from tickwarden.operators.frames import SYMBOL_TS_KEYS, with_trade_date, join_aggregate

# HLL sketches with 2**15 registers have a 0.6% standard error and count small sets exactly.
_SKETCH_BITS = 15


def find_off_grid_snapshots(quotes: DataFrame, slot_minutes: int = 5) -> DataFrame:
    """Return snapshots whose minute is not a multiple of the snapshot interval."""
    return (
        quotes.withColumn("minutes_off", minute("ts") % slot_minutes)
        .filter("minutes_off != 0")
        .groupBy("symbol", "expiry", "ts", "minutes_off")
        .agg(count("*").alias("n_rows"))
    )


def find_incomplete_strikes(quotes: DataFrame) -> DataFrame:
    """Return strikes that do not have exactly two rows in a snapshot."""
    return (
        quotes.dropna(subset=["ts", "strike"])
        .groupBy(*STRIKE_TS_KEYS)
        .agg(
            count("*").alias("n_rows"),
            count_if(is_call()).alias("n_calls"),
            count_if(is_put()).alias("n_puts"),
        )
        .filter("n_rows != 2")
    )


def find_invalid_option_contracts(quotes: DataFrame) -> DataFrame:
    """Return quotes with an invalid strike or side."""
    return quotes.select(
        "seq",
        "symbol",
        "source_file",
        "ts",
        "strike",
        "side",
        checks.check_strike().alias("bad_strike"),
        checks.check_side().alias("bad_side"),
    ).filter("bad_strike OR bad_side")


def profile_iv(
    quotes: DataFrame, high_iv: float = 1.0, extreme_iv: float = 1.5
) -> DataFrame:
    """Count null, zero, high and extreme implied volatilities per symbol, expiry and day."""
    iv = col("iv")
    return (
        with_trade_date(quotes)
        .groupBy("symbol", "expiry", "trade_date")
        .agg(
            count("*").alias("n_rows"),
            count_if(iv.isNull()).alias("n_null"),
            count_if(iv == 0).alias("n_zero"),
            count_if(iv > high_iv).alias("n_high"),
            count_if((iv <= 0) | (iv > extreme_iv)).alias("n_extreme"),
        )
    )


def intrinsic_violations(
    quotes: DataFrame, spot: DataFrame, min_ratio: float = 0.98
) -> DataFrame:
    """Return options priced below ``min_ratio`` times their intrinsic value.

    Quotes are prefiltered using the minute's spot close that maximizes intrinsic value, so only
    candidate violations are joined to individual spot bars.
    """
    options = quotes.filter(is_call_or_put() & isnotnull("strike")).selectExpr(
        "seq AS option_seq",
        *SYMBOL_TS_KEYS,
        "expiry",
        "strike",
        "side",
        "close_px AS option_close"
    )
    closes = spot.selectExpr(
        "seq AS spot_seq", *SYMBOL_TS_KEYS, "close_px AS spot_close"
    ).dropna()
    close_ranges = closes.groupBy(*SYMBOL_TS_KEYS).agg(
        F.min("spot_close").alias("lowest"), F.max("spot_close").alias("highest")
    )

    def intrinsic_value(call_spot: str, put_spot: str) -> Column:
        strike = col("strike")
        payoff = when(is_call(), col(call_spot) - strike).otherwise(
            strike - col(put_spot)
        )
        return greatest(payoff, lit(0.0))

    return (
        join_aggregate(options, close_ranges, SYMBOL_TS_KEYS)
        .filter(col("option_close") < intrinsic_value("highest", "lowest") * min_ratio)
        .join(closes, SYMBOL_TS_KEYS)
        .withColumn("intrinsic", intrinsic_value("spot_close", "spot_close"))
        .filter(col("option_close") < col("intrinsic") * min_ratio)
        .select(
            "option_seq", "spot_seq", *options.columns[1:], "spot_close", "intrinsic"
        )
    )


def estimate_chain_cardinality(quotes: DataFrame) -> DataFrame:
    """Estimate distinct symbol, contract and quote counts per day and expiry."""

    def estimate_distinct(*columns: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS))

    return (
        with_trade_date(quotes)
        .dropna(subset=["strike", "side"])
        .groupBy("trade_date", "expiry")
        .agg(
            count("*").alias("n_rows"),
            estimate_distinct("symbol").alias("n_symbols"),
            estimate_distinct("symbol", "strike", "side").alias("n_contracts"),
            estimate_distinct("symbol", "strike", "side", "ts").alias("n_quotes"),
        )
    )
