"""Serve tables of data access requests in bulk using equi-joins.

Requests have ``request_id``, ``symbol`` and ``req_ts``. The market tables may be raw or stored.
For stored tables, ``anomaly_code`` is passed through to the result.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from tickwarden.functions.clock import (
    MINUTES_PER_DAY,
    at_minute,
    date_of,
    floor_to_minutes,
    is_whole_minute,
    minute_of_day,
    minutes,
    parse_minute_of_day,
)
from tickwarden.functions.prices import PRICE_OHLC, simple_return
from tickwarden.operators.crowding import is_skewed
from tickwarden.operators.frames import (
    SYMBOL_TS_KEYS,
    SYMBOL_DAY_KEYS,
    with_trade_date,
    join_aggregate,
    outer_join_aggregate,
    get_latest_spot_closes,
    drop_null_timestamps,
    top_n_per_key,
)
from tickwarden.operators.ordering import TIME_ORDER
from tickwarden.operators.series import Series
from tickwarden.operators.sifting import prefilter_by_keys
from tickwarden.storage.scratch import stage

LOOKBACK_MINUTES = 30
QUOTE_COLUMNS = ["ts", "expiry", "strike", "side", *PRICE_OHLC, "volume", "oi", "iv"]


def _anomaly_code_columns(df: DataFrame) -> list[str]:
    return [column for column in df.columns if column == "anomaly_code"]


def _add_time_bucket(df: DataFrame, bucket_minutes: int) -> DataFrame:
    return drop_null_timestamps(df).withColumn(
        "bucket", floor_to_minutes(col("ts"), bucket_minutes)
    )


def _join_lookback_window(
    requests: DataFrame, df: DataFrame, lookback_minutes: int
) -> DataFrame:
    """Join each request to its symbol's rows in the lookback window, inclusive of both ends.

    Buckets are as long as the window, so it overlaps only the two containing its endpoints and the
    range join becomes an equi-join. ``lookback_minutes`` must divide a day evenly.
    """
    if MINUTES_PER_DAY % lookback_minutes:
        raise ValueError(
            f"A lookback of {lookback_minutes} minutes does not divide a day."
        )
    start = col("window_start")
    end = col("req_ts")
    buckets = array(
        floor_to_minutes(start, lookback_minutes),
        floor_to_minutes(end, lookback_minutes),
    )
    return (
        requests.select(
            "request_id",
            "symbol",
            end,
            (end - minutes(lookback_minutes)).alias("window_start"),
        )
        .withColumn("bucket", explode(buckets))
        .join(_add_time_bucket(df, lookback_minutes), ["symbol", "bucket"])
        .filter(col("ts").between(start, end))
    )


def get_price(
    requests: DataFrame,
    spot: DataFrame,
    futures: DataFrame,
    mid_legs: DataFrame | None = None,
) -> DataFrame:
    """Return the spot bar and both futures legs at exactly the requested timestamp.

    Requests without a spot bar are dropped. If the legs are stored separately, ``futures`` holds
    the near-month legs, and ``mid_legs`` is looked up only for the requested bars.
    """
    bars = requests.selectExpr("request_id", "symbol", "req_ts AS ts").join(
        spot, SYMBOL_TS_KEYS
    )
    joined = bars.drop("seq").join(futures.drop("anomaly_code"), SYMBOL_TS_KEYS, "left")
    if mid_legs is not None:
        joined = joined.join(
            mid_legs.drop("anomaly_code"), [*SYMBOL_TS_KEYS, "seq"], "left"
        )
    return joined.selectExpr(
        "request_id",
        *SYMBOL_TS_KEYS,
        "open_px AS spot_open",
        "high_px AS spot_high",
        "low_px AS spot_low",
        "close_px AS spot_close",
        "volume AS spot_volume",
        "near_month_open AS fut_near_open",
        "near_month_close AS fut_near_close",
        "mid_month_open AS fut_mid_open",
        "mid_month_close AS fut_mid_close",
        *_anomaly_code_columns(spot),
    )


def get_signals(
    requests: DataFrame,
    quotes: DataFrame,
    max_age_minutes: int = 5,
    staged: bool = True,
) -> DataFrame:
    """Return the full option chain from the latest snapshot as of each request.

    Requests with no snapshot within ``max_age_minutes`` return no rows. With ``staged``, snapshot
    timestamps are materialised first so that quotes at other times are never shuffled. This is
    unnecessary if ``quotes`` is already filtered to the requested data.
    """
    as_of = (
        _join_lookback_window(
            requests, quotes.select(*SYMBOL_TS_KEYS).distinct(), max_age_minutes
        )
        .groupBy("request_id", "symbol", "req_ts")
        .agg(F.max("ts").alias("ts"))
    )
    if staged:
        as_of = stage(as_of)
        quotes = prefilter_by_keys(quotes, as_of, SYMBOL_TS_KEYS)
    chains = quotes.join(as_of, SYMBOL_TS_KEYS)
    return chains.selectExpr(
        "request_id",
        "seq",
        "symbol",
        "req_ts",
        *QUOTE_COLUMNS,
        *_anomaly_code_columns(quotes),
    )


def get_features(
    requests: DataFrame, spot: DataFrame, lookback_minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Return the spot bars in the lookback window with their returns; ``recency`` 1 is the latest.

    The window start is exclusive, and returns use only bars inside the window.
    """
    columns = ["request_id", "seq", *SYMBOL_TS_KEYS, "close_px", "volume"]
    bars = (
        _join_lookback_window(requests, spot, lookback_minutes)
        .filter(col("ts") > col("window_start"))
        .select(*columns, *_anomaly_code_columns(spot))
    )
    series = Series.uncut(["request_id"], TIME_ORDER)
    if is_skewed(_add_time_bucket(spot, lookback_minutes), ["symbol", "bucket"]):
        bars = stage(bars)
        series = Series.plan(bars, ["request_id"], TIME_ORDER)
    bars = series.with_totals(series.gather(bars), {"n_bars": F.count("*")})
    bars = series.settle(series.with_previous(bars, {"previous": "close_px"}))
    return series.with_position(bars, "position").select(
        *columns,
        simple_return(col("close_px"), col("previous")).cast("float").alias("ret"),
        (col("n_bars") - col("position")).cast("int").alias("recency"),
        *_anomaly_code_columns(spot),
    )


def get_features_batch(
    requests: DataFrame, spot: DataFrame, futures: DataFrame, vix: DataFrame
) -> DataFrame:
    """Return spot, near-month futures and VIX values at each requested time, or null if missing.

    Rows are ordered by ``batch_id`` and ``req_ts``; a large batch spans several partitions.
    """
    join_keys = ["symbol", "req_ts"]
    bars = spot.selectExpr(
        "symbol",
        "ts AS req_ts",
        "close_px AS spot_close",
        "volume AS spot_volume",
        *_anomaly_code_columns(spot),
    )
    near_closes = futures.selectExpr(
        "symbol", "ts AS req_ts", "near_month_close AS near_fut_close"
    )
    return (
        requests.join(bars, join_keys, "left")
        .join(near_closes, join_keys, "left")
        .join(vix.selectExpr("ts AS req_ts", "vix_close"), "req_ts", "left")
        .select(
            "request_id",
            "batch_id",
            "symbol",
            "req_ts",
            "spot_close",
            "spot_volume",
            "near_fut_close",
            "vix_close",
            *_anomaly_code_columns(spot),
        )
        .orderBy("batch_id", "req_ts", "request_id")
    )


def explode_date_ranges(
    requests: DataFrame, min_date: Column, max_date: Column
) -> DataFrame:
    """Explode each range request into one row per ``trade_date`` within the given bounds."""
    start = greatest(date_of("req_ts"), min_date)
    end = least(date_of("end_ts"), max_date)
    return (
        requests.dropna(subset=["symbol", "req_ts", "end_ts"])
        .filter(min_date.isNotNull() & (start <= end))
        .withColumn("trade_date", explode(sequence(start, end)))
        .select("request_id", "symbol", "req_ts", "trade_date")
    )


def get_range(
    requests: DataFrame, quotes: DataFrame, stored_days: Sequence[date] | None = None
) -> DataFrame:
    """Return all of the symbol's quotes from the date of ``req_ts`` to the date of ``end_ts``.

    Each request is exploded into days, limited to the date range of its symbol's quotes. A store
    can pass ``stored_days`` instead to skip the scan that computes this range.
    """
    if stored_days is None:
        quotes = with_trade_date(quotes)
        date_bounds = quotes.groupBy("symbol").agg(
            F.min("trade_date"), F.max("trade_date")
        )
        with_bounds = join_aggregate(
            requests, date_bounds.toDF("symbol", "oldest", "newest"), ["symbol"]
        )
        request_days = explode_date_ranges(with_bounds, col("oldest"), col("newest"))
    else:
        request_days = explode_date_ranges(requests, *get_date_bounds(stored_days))
    return request_days.join(quotes, SYMBOL_DAY_KEYS).select(
        "request_id", "seq", "symbol", *QUOTE_COLUMNS, *_anomaly_code_columns(quotes)
    )


def get_date_bounds(days: Sequence[date]) -> list[Column]:
    """Return the minimum and maximum dates as literals, or nulls if ``days`` is empty."""
    return [lit(agg_fn(days, default=None)).cast("date") for agg_fn in (min, max)]


def get_cross_section(
    spot: DataFrame, quotes: DataFrame, time_of_day: str = "10:15"
) -> DataFrame:
    """Return every symbol's option chain and spot close at exactly ``time_of_day`` each day."""
    ts = col("ts")
    is_target_time = (
        minute_of_day(ts) == parse_minute_of_day(lit(time_of_day))
    ) & is_whole_minute(ts)
    return join_chains_with_spot(
        spot.filter(is_target_time), quotes.filter(is_target_time)
    )


def join_chains_with_spot(spot: DataFrame, quotes: DataFrame) -> DataFrame:
    """Full outer join quotes with the latest spot close for each symbol and timestamp."""
    chains = quotes.selectExpr(
        *SYMBOL_TS_KEYS,
        "expiry",
        "strike",
        "side",
        "close_px AS option_close",
        "oi",
        "iv",
    )
    return outer_join_aggregate(chains, get_latest_spot_closes(spot), SYMBOL_TS_KEYS)


def get_first_timestamps(
    spot: DataFrame, count: int = 1000, single_calls: int = 100
) -> DataFrame:
    """Return each symbol's earliest distinct timestamps, for use in access benchmarks."""
    timestamps = drop_null_timestamps(spot).select(*SYMBOL_TS_KEYS).distinct()
    return top_n_per_key(timestamps, ["symbol"], [col("ts")], count, "ts_rank").select(
        "symbol",
        "ts_rank",
        "ts",
        (col("ts_rank") <= single_calls).alias("for_single_calls"),
    )


def request_outcomes(
    requests: DataFrame, spot: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Label each price lookup as served or with the first applicable failure reason."""
    bar_keys = spot.selectExpr("symbol", "ts AS req_ts", "true AS has_bar").distinct()
    symbols = spot.selectExpr("symbol", "true AS is_known").distinct()
    sessions = calendar.select(
        "cal_date",
        "is_trading_day",
        at_minute(col("cal_date"), parse_minute_of_day(col("session_start"))).alias(
            "opens"
        ),
        at_minute(col("cal_date"), parse_minute_of_day(col("session_end"))).alias(
            "closes"
        ),
    )
    req_ts = col("req_ts")
    outcome = (
        when(col("symbol").isNull() | req_ts.isNull(), "invalid")
        .when(col("has_bar"), "served")
        .when(col("is_known").isNull(), "unknown_symbol")
        .when(col("cal_date").isNull(), "outside_calendar")
        .when(
            expr("NOT is_trading_day OR opens IS NULL OR closes IS NULL"),
            "market_closed",
        )
        .when(req_ts < col("opens"), "pre_open")
        .when(req_ts >= col("closes"), "after_close")
        .when(~is_whole_minute(req_ts), "off_minute")
        .otherwise("missing_bar")
    )
    joined = join_aggregate(requests, bar_keys, ["symbol", "req_ts"], "left")
    return (
        join_aggregate(joined, symbols, ["symbol"], "left")
        .join(sessions, date_of(req_ts) == col("cal_date"), "left")
        .select("request_id", "api_name", outcome.alias("outcome"))
    )
