"""Operators for the futures basis: the near-month futures close minus the spot close."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, sqrt, var_pop

from tickwarden.functions.prices import NEAR_MONTH_OHLC, PRICE_OHLC
from tickwarden.operators.frames import (
    SYMBOL_TS_KEYS,
    join_aggregate,
    deduplicate_latest,
    drop_null_timestamps,
)
from tickwarden.storage.scratch import stage


def join_latest_closes(spot: DataFrame, futures: DataFrame) -> DataFrame:
    """Join the latest spot close to the latest near-month close and expiry per symbol and time."""
    return deduplicate_latest(
        drop_null_timestamps(spot), SYMBOL_TS_KEYS, PRICE_OHLC.close
    ).join(
        deduplicate_latest(
            drop_null_timestamps(futures),
            SYMBOL_TS_KEYS,
            NEAR_MONTH_OHLC.close,
            "near_month_expiry",
        ),
        SYMBOL_TS_KEYS,
    )


def basis_stability(
    spot: DataFrame, futures: DataFrame, sigmas: float = 3.0
) -> DataFrame:
    """Return bar pairs whose absolute basis exceeds their symbol's mean + ``sigmas`` * stddev.

    Every pairing of duplicate bars counts, but the mean and standard deviation are derived from
    each side's per-minute moments. Only spot bars that exceed the limit against at least one
    futures bar are joined to the futures.
    """
    spot = spot.selectExpr(
        "seq AS spot_seq", *SYMBOL_TS_KEYS, "close_px AS spot"
    ).dropna()
    futures = futures.selectExpr(
        "seq AS futures_seq", *SYMBOL_TS_KEYS, f"{NEAR_MONTH_OHLC.close} AS near"
    ).dropna()
    minute_stats = stage(
        _aggregate_moments(spot, "spot").join(
            _aggregate_moments(futures, "near"), SYMBOL_TS_KEYS
        )
    )
    outlier_minutes = join_aggregate(
        minute_stats, _compute_basis_limits(minute_stats, sigmas), ["symbol"]
    ).filter("greatest(near_max - spot_min, spot_max - near_min) > basis_limit")
    return (
        spot.join(outlier_minutes, SYMBOL_TS_KEYS)
        .filter("greatest(near_max - spot, spot - near_min) > basis_limit")
        .join(futures, SYMBOL_TS_KEYS)
        .selectExpr(
            "spot_seq",
            "futures_seq",
            *SYMBOL_TS_KEYS,
            "near - spot AS basis",
            "basis_limit",
        )
        .filter("abs(basis) > basis_limit")
    )


def _aggregate_moments(bars: DataFrame, price_col: str) -> DataFrame:
    aggregates = {"n": count, "mean": avg, "var": var_pop, "min": F.min, "max": F.max}
    return bars.groupBy(*SYMBOL_TS_KEYS).agg(
        *[
            agg_fn(price_col).alias(f"{price_col}_{name}")
            for name, agg_fn in aggregates.items()
        ]
    )


def _compute_basis_limits(minute_stats: DataFrame, sigmas: float) -> DataFrame:
    """Compute each symbol's basis limit from its within-minute plus between-minute variance."""
    basis_stats = minute_stats.selectExpr(
        "symbol",
        "double(spot_n) * near_n AS n",
        "near_mean - spot_mean AS mean",
        "spot_var + near_var AS var",
    )
    symbol_means = basis_stats.groupBy("symbol").agg(
        expr("sum(n * mean) / sum(n) AS centre")
    )
    variance = expr("try_divide(sum(n * (var + pow(mean - centre, 2))), sum(n) - 1)")
    limit = F.max("centre") + sigmas * sqrt(variance)
    joined = join_aggregate(basis_stats, symbol_means, ["symbol"])
    return joined.groupBy("symbol").agg(limit.alias("basis_limit"))
