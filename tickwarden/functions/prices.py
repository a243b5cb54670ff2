"""Price column names for each market, and price calculations."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, try_divide, when


class CandleColumns(NamedTuple):
    """The names of a candle's four OHLC columns."""

    open: str
    high: str
    low: str
    close: str


PRICE_OHLC = CandleColumns("open_px", "high_px", "low_px", "close_px")
NEAR_MONTH_OHLC = CandleColumns(
    "near_month_open", "near_month_high", "near_month_low", "near_month_close"
)
MID_MONTH_OHLC = CandleColumns(
    "mid_month_open", "mid_month_high", "mid_month_low", "mid_month_close"
)

CALL, PUT = "CE", "PE"


def is_call() -> Column:
    """Return whether an option quote's side is exactly ``CALL``."""
    return col("side") == CALL


def is_put() -> Column:
    """Return whether an option quote's side is exactly ``PUT``."""
    return col("side") == PUT


def is_call_or_put() -> Column:
    """Return whether an option quote's side is ``CALL`` or ``PUT``; null for a null side."""
    return col("side").isin(CALL, PUT)


def simple_return(price: Column, prev_price: Column) -> Column:
    """Return the relative change from ``prev_price``; null if that is null or zero."""
    return try_divide(price, prev_price) - 1


def unbounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide, returning signed infinity for a nonzero value over zero and null for 0/0.

    The repair rules rely on this so that any move from a zero price exceeds every threshold.
    """
    return coalesce(
        try_divide(numerator, denominator),
        when(numerator != 0, numerator * F.pow(denominator, -1)),
    )


def calendar_spread() -> Column:
    """Return the absolute difference between the near and mid month closes."""
    return F.abs(col(NEAR_MONTH_OHLC.close) - col(MID_MONTH_OHLC.close))


def calendar_spread_ratio() -> Column:
    """Return the calendar spread as a fraction of the near month close; null if that is zero."""
    return try_divide(calendar_spread(), col(NEAR_MONTH_OHLC.close))
