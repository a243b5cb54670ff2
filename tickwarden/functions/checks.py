"""Data quality checks for individual bars and quotes, each returning a boolean column.

A check returns null, and so flags no anomaly, when a required input is null. Checks that compare
adjacent rows take the window spec that defines the row order.
"""

import operator
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lit

from tickwarden.functions.clock import minutes
from tickwarden.functions.prices import (
    NEAR_MONTH_OHLC,
    CandleColumns,
    is_call_or_put,
    calendar_spread_ratio,
    unbounded_ratio,
)


def check_backward_jump(prev_ts: Column) -> Column:
    """Flag rows whose timestamp is earlier than that of the previous row in arrival order."""
    return col("ts") < prev_ts


def check_missing_candle(window: WindowSpec, max_gap_minutes: int) -> Column:
    """Flag rows more than ``max_gap_minutes`` after the previous row."""
    return col("ts") > lag("ts").over(window) + minutes(max_gap_minutes)


def check_ohlc(candle: CandleColumns, test_open: bool = False) -> Column:
    """Flag bars with low > high, or the close (also the open if ``test_open``) out of range."""
    price_cols = [candle.close, candle.open] if test_open else [candle.close]
    out_of_range = [
        f"{price} > {candle.high} OR {price} < {candle.low}" for price in price_cols
    ]
    return expr(" OR ".join([f"{candle.low} > {candle.high}", *out_of_range]))


def check_spread(max_ratio: float) -> Column:
    """Flag rows where the near/mid month calendar spread ratio exceeds ``max_ratio``."""
    return calendar_spread_ratio() > max_ratio


def check_stale(
    window: WindowSpec, run: int, close_col: str = NEAR_MONTH_OHLC.close
) -> Column:
    """Flag the last of ``run`` consecutive futures bars with volume but an unchanged close.

    Requires a lookback of ``run`` rows.
    """
    price = col(close_col)
    unchanged = [lag(price, offset + 1).over(window) == price for offset in range(run)]
    has_volume = [
        lag("near_month_volume", offset).over(window) > 0 for offset in range(run)
    ]
    return reduce(operator.and_, unchanged + has_volume)


def check_misplaced(
    prev_close: Column, close: Column, next_close: Column, max_move: float
) -> Column:
    """Flag isolated peaks and dips: the close jumps and reverses, both by over ``max_move``."""
    current_return = unbounded_ratio(close, prev_close) - 1
    next_return = unbounded_ratio(next_close - close, close)
    is_peak = (current_return > max_move) & (next_return < -max_move)
    is_dip = (current_return < -max_move) & (next_return > max_move)
    return is_peak | is_dip


def check_price_spike(
    prev_close: Column, candle: CandleColumns, max_move: float
) -> Column:
    """Flag bars whose relative range or absolute close-to-close return exceeds ``max_move``."""
    range_ratio = expr(f"try_divide({candle.high} - {candle.low}, {candle.low})")
    close_return = unbounded_ratio(col(candle.close), prev_close) - 1
    return (range_ratio > max_move) | (F.abs(close_return) > max_move)


def check_strike() -> Column:
    """Flag quotes with a null or non-positive strike. Never returns null."""
    return coalesce(col("strike") <= 0, lit(True))


def check_side() -> Column:
    """Flag quotes whose side is not exactly ``CALL`` or ``PUT``. Never returns null."""
    return coalesce(~is_call_or_put(), lit(True))
