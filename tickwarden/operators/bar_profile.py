"""Data quality checks for raw spot and futures bars."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import col, count, count_if, min_by, struct, when

from tickwarden.functions import checks
from tickwarden.functions.prices import (
    MID_MONTH_OHLC,
    NEAR_MONTH_OHLC,
    PRICE_OHLC,
    CandleColumns,
    calendar_spread,
    calendar_spread_ratio,
)
from tickwarden.operators.frames import (
    SYMBOL_TS_KEYS,
    SYMBOL_DAY_KEYS,
    find_rule_violations,
    with_trade_date,
    join_aggregate,
)
from tickwarden.operators.ordering import TIME_ORDER
from tickwarden.operators.series import Series


def bad_prices(spot: DataFrame) -> DataFrame:
    """Return spot bars with invalid OHLC prices, along with the rules they violate."""
    open_px, high, low, close = map(col, PRICE_OHLC)
    rules = {
        "low_not_positive": low <= 0,
        "high_below_low": high < low,
        "high_below_open": high < open_px,
        "high_below_close": high < close,
        "low_above_open": low > open_px,
        "low_above_close": low > close,
    }
    return find_rule_violations(spot.select("seq", *SYMBOL_TS_KEYS, *PRICE_OHLC), rules)


def count_frozen_bars(bars: DataFrame, ohlc_columns: CandleColumns) -> DataFrame:
    """Count frozen bars (open = high, close = low) and flat bars (all prices equal) per symbol."""
    open_px, high, low, close = map(col, ohlc_columns)
    is_frozen = (open_px == high) & (low == close)
    return (
        bars.groupBy("symbol")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_frozen).alias("n_frozen"),
            count_if(is_frozen & (high == low)).alias("n_flat"),
        )
        .withColumn("frozen_share", col("n_frozen") / col("n_rows"))
    )


def find_abnormal_spreads(
    futures: DataFrame, max_spread_ratio: float = 0.05
) -> DataFrame:
    """Return futures bars whose near/mid-month calendar spread exceeds ``max_spread_ratio``."""
    return futures.filter(checks.check_spread(max_spread_ratio)).select(
        "seq",
        *SYMBOL_TS_KEYS,
        NEAR_MONTH_OHLC.close,
        MID_MONTH_OHLC.close,
        calendar_spread().alias("spread"),
        calendar_spread_ratio().alias("spread_pct"),
    )


def find_stale_windows(futures: DataFrame, min_run_length: int = 5) -> DataFrame:
    """Return bars that end a run of traded bars with no price change, with the run length."""

    def mark_stale(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "stale", checks.check_stale(window, run=1).eqNullSafe(True)
        )

    bars = with_trade_date(futures).select(
        "seq", *SYMBOL_TS_KEYS, "trade_date", NEAR_MONTH_OHLC.close, "near_month_volume"
    )
    series = Series.plan(bars, SYMBOL_DAY_KEYS, TIME_ORDER)
    bars = series.settle(series.slide(bars, mark_stale, before=1))
    bars = series.settle(series.with_position(bars, "position"))
    return (
        series.with_max_before(bars, "last_fresh", when(~col("stale"), col("position")))
        .filter("stale")
        .selectExpr(
            "seq",
            *SYMBOL_TS_KEYS,
            NEAR_MONTH_OHLC.close,
            "position - last_fresh AS run_length",
        )
        .filter(col("run_length") >= min_run_length)
    )


def find_futures_expiry_errors(futures: DataFrame) -> DataFrame:
    """Return bars whose expiries are missing, past, out of order or differ from the daily mode."""
    near_expiry = col("near_month_expiry")
    mid_expiry = col("mid_month_expiry")
    bars = with_trade_date(futures).select(
        "seq", *SYMBOL_TS_KEYS, near_expiry, mid_expiry, "trade_date"
    )
    modal_expiries = (
        bars.filter(near_expiry.isNotNull())
        .groupBy(*SYMBOL_DAY_KEYS, near_expiry)
        .count()
        .groupBy(*SYMBOL_DAY_KEYS)
        .agg(
            min_by(near_expiry, struct(-col("count"), near_expiry)).alias(
                "usual_near_expiry"
            )
        )
    )
    rules = {
        "missing": near_expiry.isNull() | mid_expiry.isNull(),
        "expired": near_expiry < col("trade_date"),
        "out_of_order": mid_expiry <= near_expiry,
        "unusual": near_expiry != col("usual_near_expiry"),
    }
    return find_rule_violations(
        join_aggregate(bars, modal_expiries, SYMBOL_DAY_KEYS, "left"), rules
    ).select(
        "seq",
        *SYMBOL_TS_KEYS,
        near_expiry,
        mid_expiry,
        "usual_near_expiry",
        "broken_rules",
    )
