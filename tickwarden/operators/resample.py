"""Resampling of one-minute bars to longer intervals.

A partial bar stores the timestamps of its open and close, so partial bars can be merged in any
order. Batch resampling merges single rows; the live table merges each batch into stored bars.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, struct, when

from tickwarden.functions.clock import ceil_to_minutes, date_of
from tickwarden.functions.prices import PRICE_OHLC, simple_return
from tickwarden.operators.frames import (
    SYMBOL_DAY_KEYS,
    drop_null_timestamps,
    top_n_per_key,
)

_TICK_STRUCT = "struct<ts: timestamp_ntz, seq: bigint, price: double>"
PARTIAL_BAR_SCHEMA = {
    "symbol": "string",
    "bar_end": "timestamp_ntz",
    "opening": _TICK_STRUCT,
    "high_px": "double",
    "low_px": "double",
    "closing": _TICK_STRUCT,
    "n_rows": "bigint",
}


def to_partial_bars(bars: DataFrame, bar_minutes: int = 5) -> DataFrame:
    """Convert each one-minute bar to a partial bar for the interval ending at or after its time."""

    def to_tick(price_col: str) -> Column:
        return when(
            col(price_col).isNotNull(),
            struct("ts", "seq", col(price_col).alias("price")),
        )

    return drop_null_timestamps(bars).select(
        "symbol",
        ceil_to_minutes(col("ts"), bar_minutes).alias("bar_end"),
        to_tick(PRICE_OHLC.open).alias("opening"),
        PRICE_OHLC.high,
        PRICE_OHLC.low,
        to_tick(PRICE_OHLC.close).alias("closing"),
        lit(1).alias("n_rows"),
    )


def merge_partial_bars(partials: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial bars into one per symbol and interval, also computing any ``extra_aggs``."""
    return partials.groupBy("symbol", "bar_end").agg(
        F.min("opening").alias("opening"),
        F.max(PRICE_OHLC.high).alias(PRICE_OHLC.high),
        F.min(PRICE_OHLC.low).alias(PRICE_OHLC.low),
        F.max("closing").alias("closing"),
        F.sum("n_rows").alias("n_rows"),
        *extra_aggs,
    )


def finalize_bars(merged: DataFrame) -> DataFrame:
    """Flatten merged partial bars to OHLC bars, dropping those missing any of the four prices."""
    return merged.selectExpr(
        "symbol",
        "bar_end",
        "opening.price AS open_px",
        "high_px",
        "low_px",
        "closing.price AS close_px",
        "n_rows",
    ).dropna(subset=list(PRICE_OHLC))


def resample(bars: DataFrame, bar_minutes: int = 5) -> DataFrame:
    """Resample to ``bar_minutes`` intervals, closed on the right and labelled by their end."""
    return finalize_bars(merge_partial_bars(to_partial_bars(bars, bar_minutes)))


def top_volatile_bars(
    bars: DataFrame, top_n: int = 5, bar_minutes: int = 5
) -> DataFrame:
    """Return the top resampled bars by absolute return per symbol and day, ignoring overnight gaps."""
    prev_close = lag(PRICE_OHLC.close).over(
        Window.partitionBy(*SYMBOL_DAY_KEYS).orderBy("bar_end")
    )
    returns = (
        resample(bars, bar_minutes)
        .withColumn("trade_date", date_of("bar_end"))
        .withColumn("ret", simple_return(col(PRICE_OHLC.close), prev_close))
        .filter(col("ret").isNotNull())
    )
    ranked = top_n_per_key(
        returns,
        SYMBOL_DAY_KEYS,
        [F.abs("ret").desc(), col("bar_end")],
        top_n,
        "bar_rank",
    )
    return ranked.select(*SYMBOL_DAY_KEYS, "bar_rank", "bar_end", *PRICE_OHLC, "ret")
