"""Per-feed validation: set anomaly flags on every row and repair bar prices."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, count, lag, lead, struct

from tickwarden.functions import checks
from tickwarden.functions.anomaly import Anomaly, encode_anomalies
from tickwarden.functions.prices import (
    MID_MONTH_OHLC,
    NEAR_MONTH_OHLC,
    PRICE_OHLC,
    CandleColumns,
)
from tickwarden.operators.chain import CONTRACT_KEYS
from tickwarden.operators.crowding import Census
from tickwarden.operators.frames import STRIKE_KEYS, SYMBOL_DAY_KEYS, with_trade_date
from tickwarden.operators.ordering import ARRIVAL_ORDER, TIME_ORDER, Ordering
from tickwarden.operators.quarantine import QUOTE_RULES, filter_valid_rows
from tickwarden.operators.repairs import (
    impute_moving_mean,
    impute_previous,
    get_repair_conditions,
)
from tickwarden.operators.series import Series

# A repaired price is a three-row moving average whose oldest row may have been forward-filled
# from the preceding row. Whether a row is forward-filled depends on the following row.
REPAIR_ROWS_BEFORE = 3
REPAIR_ROWS_AFTER = 1


@dataclass(frozen=True)
class BarLimits:
    """Thresholds for the bar validation rules.

    Attributes:
        max_gap_minutes: maximum expected gap between consecutive bars within a day.
        max_move: maximum plausible relative price change within a bar or between two bars.
        max_spread: maximum plausible relative spread between the futures legs.
        stale_run: number of traded bars without a price change that marks a feed as stale.
    """

    max_gap_minutes: int = 1
    max_move: float = 0.01
    max_spread: float = 0.05
    stale_run: int = 5


DEFAULT_BAR_LIMITS = BarLimits()


def validate_spot(
    bars: DataFrame,
    limits: BarLimits = DEFAULT_BAR_LIMITS,
    arrival: Ordering = ARRIVAL_ORDER,
    census: Census | None = None,
) -> DataFrame:
    """Flag anomalies and repair prices in spot bars with a non-null timestamp.

    Adds ``trade_date``, ``anomaly_code`` and the two columns where ``operators.repairs`` stores
    the original prices. Adjacent bars are determined by arrival order per symbol, across days.
    Pass a precomputed ``census`` to avoid an extra scan of the bars.
    """
    conditions = {Anomaly.OHLC: checks.check_ohlc(PRICE_OHLC, test_open=True)}
    return _validate_bars(
        bars, [PRICE_OHLC], conditions, limits, arrival, census, find_stale=False
    )


def validate_futures(
    bars: DataFrame,
    limits: BarLimits = DEFAULT_BAR_LIMITS,
    arrival: Ordering = ARRIVAL_ORDER,
    census: Census | None = None,
) -> DataFrame:
    """Flag anomalies and repair prices in wide-format futures bars, as in ``validate_spot``.

    Repairs are triggered by the near-month leg and replace the prices of both legs.
    """
    conditions = {
        Anomaly.OHLC: checks.check_ohlc(NEAR_MONTH_OHLC)
        | checks.check_ohlc(MID_MONTH_OHLC),
        Anomaly.WIDE_SPREAD: checks.check_spread(limits.max_spread),
    }
    return _validate_bars(
        bars,
        [NEAR_MONTH_OHLC, MID_MONTH_OHLC],
        conditions,
        limits,
        arrival,
        census,
        find_stale=True,
    )


def _validate_bars(
    bars: DataFrame,
    candles: Sequence[CandleColumns],
    row_conditions: Mapping[Anomaly, Column],
    limits: BarLimits,
    arrival: Ordering,
    census: Census | None,
    find_stale: bool,
) -> DataFrame:
    """Apply the per-symbol cross-day rules, then the intraday rules.

    All rules share a single shuffle unless the data is skewed by symbol.
    """
    primary_candle = candles[0]
    price_cols = [col_name for candle in candles for col_name in candle]

    def apply_cross_day_rules(df: DataFrame, window: WindowSpec) -> DataFrame:
        close = col(primary_candle.close)
        previous_close = col(f"_previous.{primary_candle.close}")
        bar = struct("ts", *price_cols)
        lag1_bar, lag2_bar = (lag(bar, offset).over(window) for offset in (1, 2))

        df = df.withColumns({"_previous": lag1_bar, "_next": lead(close).over(window)})
        is_misplaced = checks.check_misplaced(
            previous_close, close, col("_next"), limits.max_move
        )
        df = impute_previous(df, is_misplaced, price_cols, "_previous")

        df = df.withColumns({"_previous": lag1_bar, "_older": lag2_bar})
        is_spike = checks.check_price_spike(
            previous_close, primary_candle, limits.max_move
        )
        df = impute_moving_mean(df, is_spike, price_cols, ["_older", "_previous"])

        is_backward_jump = checks.check_backward_jump(col("_previous.ts"))
        df = add_anomaly_bits(
            df, {Anomaly.BACKWARD_JUMP: is_backward_jump, **get_repair_conditions()}
        )
        return df.drop("_previous", "_older", "_next")

    def apply_intraday_rules(df: DataFrame, window: WindowSpec) -> DataFrame:
        conditions = {
            Anomaly.DUPLICATE_TIME: col("_copies") > 1,
            Anomaly.MISSING_CANDLE: checks.check_missing_candle(
                window, limits.max_gap_minutes
            ),
        }
        if find_stale:
            conditions[Anomaly.STALE] = checks.check_stale(
                window, limits.stale_run, "_raw_close"
            )
        return add_anomaly_bits(df, conditions)

    df = with_trade_date(bars).withColumns(
        {
            "anomaly_code": encode_anomalies(row_conditions),
            "_raw_close": col(primary_candle.close),
        }
    )
    census = census or Census.take(bars, counter=arrival.columns[-1])
    symbol_series, daily_series = (
        Series.plan(df, keys, arrival, census) for keys in (["symbol"], SYMBOL_DAY_KEYS)
    )
    df = symbol_series.slide(
        df, apply_cross_day_rules, REPAIR_ROWS_BEFORE, REPAIR_ROWS_AFTER
    )
    df = daily_series.with_totals(
        daily_series.settle(df), {"_copies": count("*")}, by=["ts"]
    )
    df = daily_series.slide(
        df, apply_intraday_rules, before=limits.stale_run if find_stale else 1
    )
    return df.drop("_raw_close", "_copies")


def add_anomaly_bits(df: DataFrame, conditions: Mapping[Anomaly, Column]) -> DataFrame:
    """Set additional bits in the ``anomaly_code`` bitmask."""
    return df.withColumn(
        "anomaly_code", encode_anomalies(conditions, onto="anomaly_code")
    )


def validate_options(quotes: DataFrame, check_contracts: bool = False) -> DataFrame:
    """Flag anomalies in option quotes that pass the quarantine rules. Prices are never repaired.

    Quotes in a chain share timestamps, so duplicate timestamps are not flagged and time order is
    checked per contract.

    ``check_contracts`` sets bit 128 for a zero strike, and for every row of a strike that does
    not have exactly two rows in its snapshot. Sparse chains trigger it all day, so it is disabled
    in the warehouse.
    """
    quotes = with_trade_date(filter_valid_rows(quotes, QUOTE_RULES))
    if not check_contracts:
        return flag_options(quotes, Series.plan(quotes, CONTRACT_KEYS, ARRIVAL_ORDER))
    strike_series = Series.plan(quotes, STRIKE_KEYS, TIME_ORDER)
    contract_series = strike_series.subdivide(quotes, CONTRACT_KEYS, ARRIVAL_ORDER)
    quotes_with_counts = strike_series.with_totals(
        strike_series.gather(quotes), {"_sides": count("*")}, by=["ts"]
    )
    conditions = {
        Anomaly.INVALID_CONTRACT: checks.check_strike() | (col("_sides") != 2)
    }
    return add_anomaly_bits(
        flag_options(quotes_with_counts, contract_series), conditions
    ).drop("_sides")


def flag_options(quotes: DataFrame, contract_series: Series) -> DataFrame:
    """Set the warehouse's backward-jump and OHLC bits on valid quotes, using the given series."""
    conditions = {
        Anomaly.BACKWARD_JUMP: checks.check_backward_jump(col("_previous_ts")),
        Anomaly.OHLC: checks.check_ohlc(PRICE_OHLC),
    }
    quotes_with_lag = contract_series.with_previous(quotes, {"_previous_ts": "ts"})
    return quotes_with_lag.withColumn(
        "anomaly_code", encode_anomalies(conditions)
    ).drop("_previous_ts")
