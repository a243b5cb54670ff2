"""Completeness checks that find missing bars and snapshots using the trading calendar.

Minute presence is stored as one 60-bit mask per symbol and hour. Bars are aggregated into masks
before any shuffle, and only hours with gaps are exploded into minutes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    hour,
    isnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    trunc,
    try_divide,
    when,
)

from tickwarden.functions.clock import (
    at_minute,
    date_of,
    floor_to_minutes,
    is_whole_minute,
    minute_of_day,
    minutes,
    parse_minute_of_day,
)
from tickwarden.functions.prices import PRICE_OHLC
from tickwarden.operators.frames import (
    SYMBOL_TS_KEYS,
    SYMBOL_DAY_KEYS,
    with_trade_date,
    union_with_label,
    deduplicate_latest,
    drop_null_timestamps,
    union_all,
)

_SYMBOL_HOUR_KEYS = [*SYMBOL_DAY_KEYS, "hour"]


def get_trading_sessions(
    calendar: DataFrame, include_end: bool = True, before_minute: int | None = None
) -> DataFrame:
    """Return each trading day with the ``first_minute`` and ``last_minute`` of its expected bars.

    Args:
        calendar: the trading calendar. Only trading days with both session times are included.
        include_end: whether a bar is expected at the session's end minute.
        before_minute: an exclusive minute-of-day cutoff applied to every session.
    """
    last_minute = parse_minute_of_day(col("session_end")) - (0 if include_end else 1)
    sessions = (
        calendar.filter("is_trading_day")
        .select(
            col("cal_date").alias("trade_date"),
            parse_minute_of_day(col("session_start")).alias("first_minute"),
            last_minute.alias("last_minute"),
        )
        .dropna()
    )
    if before_minute is None:
        return sessions
    return sessions.withColumn(
        "last_minute", least("last_minute", lit(before_minute - 1))
    )


def get_expected_sessions(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Pair each symbol with every session between its first and last date in ``df``."""
    date_ranges = (
        drop_null_timestamps(df)
        .groupBy("symbol")
        .agg(
            date_of(F.min("ts")).alias("first_date"),
            date_of(F.max("ts")).alias("last_date"),
        )
    )
    months = sequence(
        trunc("first_date", "month"), "last_date", expr("INTERVAL 1 MONTH")
    )
    return (
        date_ranges.withColumn("month", explode(months))
        .join(sessions.withColumn("month", trunc("trade_date", "month")), "month")
        .filter(col("trade_date").between(col("first_date"), col("last_date")))
        .select("symbol", *sessions.columns)
    )


def _explode_range(start: Column, end: Column, step: int = 1) -> Column:
    """Explode an inclusive range into one row per step, or no rows if ``end < start``."""
    return explode(when(start <= end, sequence(start, end, lit(step))))


def generate_expected_timestamps(
    df: DataFrame, sessions: DataFrame, step: int = 1
) -> DataFrame:
    """Generate a timestamp every ``step`` minutes within each symbol's expected sessions."""
    return (
        get_expected_sessions(df, sessions)
        .withColumn(
            "minute", _explode_range(col("first_minute"), col("last_minute"), step)
        )
        .select(
            *SYMBOL_DAY_KEYS, at_minute(col("trade_date"), col("minute")).alias("ts")
        )
    )


def _present_minutes_mask() -> Column:
    return expr("bit_or(shiftleft(1L, minute(ts)))")


def _session_mask() -> Column:
    start, end = (
        f"least(greatest({minute} - hour * 60, 0), 60)"
        for minute in ("first_minute", "last_minute + 1")
    )
    return expr(f"shiftleft(-1L, {start}) & ~shiftleft(-1L, {end})")


def _aggregate_presence_masks(bars: DataFrame, output_col: str) -> DataFrame:
    return (
        with_trade_date(bars)
        .filter(is_whole_minute(col("ts")))
        .groupBy(*SYMBOL_DAY_KEYS, hour("ts").alias("hour"))
        .agg(_present_minutes_mask().alias(output_col))
    )


def _compute_missing_masks(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute the bitmask of ``missing`` minutes per symbol and session hour."""
    first_hour, last_hour = (
        expr(f"int({bound}_minute div 60)") for bound in ("first", "last")
    )
    return (
        get_expected_sessions(bars, sessions)
        .withColumn("hour", _explode_range(first_hour, last_hour))
        .join(_aggregate_presence_masks(bars, "present"), _SYMBOL_HOUR_KEYS, "left")
        .withColumn("expected", _session_mask())
        .selectExpr(*_SYMBOL_HOUR_KEYS, "expected & ~coalesce(present, 0L) AS missing")
    )


def _explode_missing_minutes(masks: DataFrame) -> DataFrame:
    return (
        masks.filter("missing != 0")
        .withColumn("bit", explode(sequence(lit(0), lit(59))))
        .filter("getbit(missing, bit) = 1")
        .withColumn("minute", col("hour") * 60 + col("bit"))
        .withColumn("ts", at_minute(col("trade_date"), col("minute")))
    )


def find_missing_candles(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the expected timestamps at which a symbol has no bar."""
    return _explode_missing_minutes(_compute_missing_masks(bars, sessions)).select(
        *SYMBOL_TS_KEYS
    )


def compute_session_coverage(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count expected minutes, present minutes and off-grid timestamps per symbol and session."""
    off_minute = when(~is_whole_minute(col("ts")), col("ts")).alias("off_minute")
    grid_mask = when(isnull("off_minute"), _session_mask()).otherwise(0)
    n_on_grid = F.sum(bit_count(grid_mask.bitwiseAND(col("seen"))))
    n_total = F.sum(bit_count("seen"))
    observed_counts = (
        with_trade_date(bars)
        .groupBy(*SYMBOL_DAY_KEYS, hour("ts").alias("hour"), off_minute)
        .agg(_present_minutes_mask().alias("seen"))
        .join(sessions, "trade_date")
        .groupBy(*SYMBOL_DAY_KEYS)
        .agg(n_on_grid.alias("n_present"), (n_total - n_on_grid).alias("n_off_grid"))
    )
    return (
        get_expected_sessions(bars, sessions)
        .join(observed_counts, SYMBOL_DAY_KEYS, "left")
        .fillna(0, ["n_present", "n_off_grid"])
        .withColumn("n_expected", expr("greatest(last_minute - first_minute + 1, 0L)"))
        .select(*SYMBOL_DAY_KEYS, "n_expected", "n_present", "n_off_grid")
        .withColumn("coverage", try_divide("n_present", "n_expected"))
    )


def feed_outages(spot: DataFrame, futures: DataFrame, sessions: DataFrame) -> DataFrame:
    """Find runs of consecutive missing minutes per feed and count those the other feed covers.

    An outage in both feeds suggests an exchange or connectivity problem, while an outage in only
    one suggests a vendor problem.
    """

    def find_gaps(bars: DataFrame, other_bars: DataFrame) -> DataFrame:
        other_masks = _aggregate_presence_masks(other_bars, "other")
        return _explode_missing_minutes(
            _compute_missing_masks(bars, sessions).join(
                other_masks, _SYMBOL_HOUR_KEYS, "left"
            )
        )

    day_window = Window.partitionBy("feed", *SYMBOL_DAY_KEYS).orderBy("minute")
    return (
        union_with_label(
            "feed",
            {"spot": find_gaps(spot, futures), "futures": find_gaps(futures, spot)},
        )
        .withColumn("run", col("minute") - row_number().over(day_window))
        .groupBy("feed", *SYMBOL_DAY_KEYS, "run")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_minutes"),
            count_if(expr("getbit(other, bit) = 1")).alias("n_other_present"),
        )
        .drop("trade_date", "run")
    )


def fill_missing_candles(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Forward-fill missing minutes with the last close, starting from each day's first valid bar.

    Bars are deduplicated first, so each window partition holds at most one row per minute of a day.
    """
    minute = col("minute")
    valid_bars = (
        with_trade_date(bars)
        .filter(is_whole_minute(col("ts")) & col(PRICE_OHLC.close).isNotNull())
        .withColumn("minute", minute_of_day(col("ts")))
        .join(sessions, "trade_date")
        .filter(minute.between(col("first_minute"), col("last_minute")))
    )
    next_minute = lead(minute).over(
        Window.partitionBy(*SYMBOL_DAY_KEYS).orderBy(minute)
    )
    is_inserted = col("covered") != minute
    fill_price = when(is_inserted, col(PRICE_OHLC.close))
    return (
        deduplicate_latest(
            valid_bars,
            [*SYMBOL_DAY_KEYS, "minute", "last_minute"],
            *PRICE_OHLC,
            "volume",
        )
        .withColumn("covers_until", coalesce(next_minute - 1, col("last_minute")))
        .withColumn("covered", _explode_range(minute, col("covers_until")))
        .select(
            "symbol",
            at_minute(col("trade_date"), col("covered")).alias("ts"),
            *[
                fill_price.otherwise(col(price_col)).alias(price_col)
                for price_col in PRICE_OHLC
            ],
            when(is_inserted, 0).otherwise(col("volume")).alias("volume"),
            is_inserted.alias("inserted"),
        )
    )


def missing_snapshots(
    quotes: DataFrame, sessions: DataFrame, slot_minutes: int = 5
) -> DataFrame:
    """Return slots in which a symbol has no quotes, with that day's previous quote timestamp.

    Quotes are aggregated to the latest timestamp per minute. Each slot is unioned into this
    timeline at its final minute and is missing if the running maximum timestamp precedes its start.
    """
    slot_end_offset = minutes(slot_minutes - 1)
    # The last slot of a day may extend past midnight.
    trade_dates = array_distinct(
        array(date_of("minute"), date_of(col("minute") - slot_end_offset))
    )
    quote_times = (
        drop_null_timestamps(quotes)
        .groupBy("symbol", floor_to_minutes(col("ts")).alias("minute"))
        .agg(F.max("ts").alias("ts"))
    )
    slots = generate_expected_timestamps(quotes, sessions, slot_minutes).select(
        *SYMBOL_DAY_KEYS,
        col("ts").alias("slot_ts"),
        (col("ts") + slot_end_offset).alias("minute"),
    )
    latest_ts = F.max("ts").over(Window.partitionBy(*SYMBOL_DAY_KEYS).orderBy("minute"))
    return (
        union_all([quote_times.withColumn("trade_date", explode(trade_dates)), slots])
        .select("symbol", "slot_ts", latest_ts.alias("previous_ts"))
        .filter(
            "slot_ts IS NOT NULL AND (previous_ts IS NULL OR previous_ts < slot_ts)"
        )
    )
