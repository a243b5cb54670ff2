"""Validation of all markets: per-feed checks followed by cross-market checks."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, lit, when, zeroifnull

from tickwarden.concurrency import map_concurrently, run_concurrently
from tickwarden.functions.anomaly import Anomaly
from tickwarden.functions.parity import DEFAULT_PARITY_MODEL, ParityModel
from tickwarden.functions.prices import NEAR_MONTH_OHLC, PRICE_OHLC
from tickwarden.operators.chain import compute_synthetic_delta
from tickwarden.operators.crowding import Census
from tickwarden.operators.deltas import (
    DEFAULT_MOVE_LIMITS,
    MoveLimits,
    find_isolated_spot_jumps,
)
from tickwarden.operators.frames import SYMBOL_TS_KEYS, join_aggregate, union_all
from tickwarden.operators.parity import BAR_MARKETS, find_outlier_minutes
from tickwarden.operators.sifting import split_by_keys
from tickwarden.operators.validation import (
    DEFAULT_BAR_LIMITS,
    BarLimits,
    validate_futures,
    validate_spot,
)
from tickwarden.sources.tables import Markets
from tickwarden.storage.scratch import stage

# The anomaly bits that the cross-market checks can set on each market's bars.
FINDING_BITS_BY_MARKET = {
    "spot": Anomaly.PARITY_SPOT | Anomaly.DELTA_SPOT,
    "futures": Anomaly.PARITY_FUTURES,
}


def collect_key_stats(**feeds: DataFrame) -> dict[str, Census]:
    """Collect key statistics once per named feed, for reuse by all of its checks."""
    spark = next(iter(feeds.values())).sparkSession
    return map_concurrently(spark, lambda _, df: Census.take(df), feeds)


def repair_bars(
    spot: DataFrame,
    futures: DataFrame,
    census: Mapping[str, Census],
    whole: Collection[str] = BAR_MARKETS,
    limits: BarLimits = DEFAULT_BAR_LIMITS,
) -> list[DataFrame]:
    """Validate and repair both bar feeds, then stage them because every later step reads them.

    For markets not in ``whole``, only the columns needed by the cross-market checks are computed.
    """

    def repair(market: str, bars: DataFrame, *required_cols: str) -> DataFrame:
        validate = validate_spot if market == "spot" else validate_futures
        validated = validate(bars, limits, census=census[market]).drop("source_file")
        return stage(
            validated
            if market in whole
            else validated.select("seq", *SYMBOL_TS_KEYS, *required_cols)
        )

    return run_concurrently(
        spot.sparkSession,
        partial(repair, "spot", spot, PRICE_OHLC.close),
        partial(repair, "futures", futures, NEAR_MONTH_OHLC.close, "near_month_expiry"),
    )


def find_parity_anomalies(
    repaired: Markets,
    model: ParityModel = DEFAULT_PARITY_MODEL,
    target_markets: Collection[str] = BAR_MARKETS,
) -> DataFrame:
    """Return symbol, ts and ``anomaly_bit`` where only spot or only futures is mispriced."""
    bit = when(col("market") == "spot", Anomaly.PARITY_SPOT.value).otherwise(
        Anomaly.PARITY_FUTURES.value
    )
    return find_outlier_minutes(repaired, model, target_markets).select(
        *SYMBOL_TS_KEYS, bit.alias("anomaly_bit")
    )


def find_delta_anomalies(
    spot: DataFrame,
    futures: DataFrame,
    synthetic_deltas: DataFrame,
    census: Mapping[str, Census],
    limits: MoveLimits = DEFAULT_MOVE_LIMITS,
) -> DataFrame:
    """Return symbol, ts and ``anomaly_bit`` where only the spot price jumped."""
    jumps = find_isolated_spot_jumps(spot, futures, synthetic_deltas, census, limits)
    return jumps.withColumn("anomaly_bit", lit(Anomaly.DELTA_SPOT.value))


def apply_anomaly_bits(
    bars: DataFrame, findings: DataFrame, mask: Anomaly
) -> DataFrame:
    """Set on each bar the ``found_bits`` for its symbol and timestamp, restricted to ``mask``."""
    code = col("anomaly_code").bitwiseOR(
        zeroifnull("found_bits").bitwiseAND(mask.value)
    )
    candidates, unmatched = split_by_keys(bars, findings, SYMBOL_TS_KEYS)
    joined = join_aggregate(candidates, findings, SYMBOL_TS_KEYS, "left")
    return (
        joined.withColumn("anomaly_code", code)
        .drop("found_bits")
        .unionByName(unmatched)
    )


def validate_triangulation(
    markets: Markets,
    wanted: Collection[str] = BAR_MARKETS,
    limits: BarLimits = DEFAULT_BAR_LIMITS,
    model: ParityModel = DEFAULT_PARITY_MODEL,
    moves: MoveLimits = DEFAULT_MOVE_LIMITS,
    census: Mapping[str, Census] | None = None,
) -> dict[str, DataFrame]:
    """Return each ``wanted`` market's repaired bars, with per-feed and cross-market anomaly bits.

    The cross-market checks run on repaired prices and do not modify them.
    """
    spark = markets.spot.sparkSession
    check_deltas = "spot" in wanted
    census = census or collect_key_stats(**markets.feeds())
    (spot, futures), synthetic_deltas = run_concurrently(
        spark,
        lambda: repair_bars(markets.spot, markets.futures, census, wanted, limits),
        lambda: (
            compute_synthetic_delta(markets.options, census["options"])
            if check_deltas
            else None
        ),
    )
    repaired = markets._replace(spot=spot, futures=futures)
    checks = [lambda: stage(find_parity_anomalies(repaired, model, wanted))]
    if check_deltas:
        checks.append(
            lambda: stage(
                find_delta_anomalies(spot, futures, synthetic_deltas, census, moves)
            )
        )
    findings = union_all(run_concurrently(spark, *checks))
    merged_findings = stage(
        findings.groupBy(*SYMBOL_TS_KEYS).agg(bit_or("anomaly_bit").alias("found_bits"))
    )
    feeds = repaired.feeds()
    return {
        market: apply_anomaly_bits(
            feeds[market], merged_findings, FINDING_BITS_BY_MARKET[market]
        )
        for market in wanted
    }
