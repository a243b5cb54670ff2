"""Cross-market validation of price moves. A real jump appears in spot, futures and options."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from tickwarden.functions.clock import MINUTES_PER_DAY, floor_to_minutes, minutes
from tickwarden.functions.prices import NEAR_MONTH_OHLC, PRICE_OHLC, is_call, is_put
from tickwarden.operators.chain import filter_pairable_quotes
from tickwarden.operators.crowding import Census
from tickwarden.operators.frames import (
    SYMBOL_TS_KEYS,
    STRIKE_KEYS,
    join_aggregate,
    deduplicate_latest,
    drop_null_timestamps,
)
from tickwarden.operators.ordering import TIME_ORDER
from tickwarden.operators.quantiles import interpolated_quantiles, rank_values
from tickwarden.operators.series import Series
from tickwarden.operators.sifting import prefilter_by_keys
from tickwarden.storage.scratch import stage

SPOT_MOVE, FUTURES_MOVE, OPTIONS_MOVE = MOVES = ("delta_s", "delta_f", "delta_o")


@dataclass(frozen=True)
class MoveLimits:
    """Jump threshold and cross-market tolerance, in index points."""

    jump: float = 50.0
    tolerance: float = 15.0

    def jumped(self, move_col: str) -> Column:
        """Check whether the absolute move exceeds the jump threshold."""
        return F.abs(col(move_col)) > self.jump

    def agree(self, left_col: str, right_col: str) -> Column:
        """Check whether two markets' moves match within the tolerance."""
        return F.abs(col(left_col) - col(right_col)) <= self.tolerance

    def alone(self, move_col: str) -> Column:
        """Check whether the other two markets agree with each other and neither agrees with this one."""
        first, second = (other_col for other_col in MOVES if other_col != move_col)
        return (
            self.agree(first, second)
            & ~self.agree(move_col, first)
            & ~self.agree(move_col, second)
        )


DEFAULT_MOVE_LIMITS = MoveLimits()


def compute_bar_deltas(
    bars: DataFrame, close_col: str, output_col: str, census: Census | None = None
) -> DataFrame:
    """Return each bar's seq, symbol, ts and change from the previous close as ``output_col``."""
    closes = drop_null_timestamps(bars).select("seq", *SYMBOL_TS_KEYS, close_col)
    series = Series.plan(closes, ["symbol"], TIME_ORDER, census)
    return series.with_previous(closes, {"previous": close_col}).select(
        "seq", *SYMBOL_TS_KEYS, (col(close_col) - col("previous")).alias(output_col)
    )


def join_spot_futures_deltas(spot: DataFrame, futures: DataFrame) -> DataFrame:
    """Join spot and futures bar deltas on symbol and timestamp."""
    spot_moves = compute_bar_deltas(
        spot, PRICE_OHLC.close, SPOT_MOVE
    ).withColumnRenamed("seq", "spot_seq")
    futures_moves = compute_bar_deltas(futures, NEAR_MONTH_OHLC.close, FUTURES_MOVE)
    return spot_moves.join(
        futures_moves.withColumnRenamed("seq", "futures_seq"), SYMBOL_TS_KEYS
    ).select("spot_seq", "futures_seq", *SYMBOL_TS_KEYS, SPOT_MOVE, FUTURES_MOVE)


def find_isolated_spot_jumps(
    spot: DataFrame,
    futures: DataFrame,
    chain_moves: DataFrame,
    census: Mapping[str, Census],
    limits: MoveLimits = DEFAULT_MOVE_LIMITS,
) -> DataFrame:
    """Return the symbols and timestamps of spot jumps that neither futures nor options confirm.

    ``chain_moves`` is the output of ``compute_synthetic_delta``. Spot moves within tolerance of
    either of two agreeing markets form a single interval, so only each minute's minimum and
    maximum jump are checked.
    """
    jumps = stage(
        compute_bar_deltas(spot, PRICE_OHLC.close, SPOT_MOVE, census["spot"])
        .filter(limits.jumped(SPOT_MOVE))
        .groupBy(*SYMBOL_TS_KEYS)
        .agg(array(F.min(SPOT_MOVE), F.max(SPOT_MOVE)).alias("extremes"))
    )
    futures_moves = compute_bar_deltas(
        futures, NEAR_MONTH_OHLC.close, FUTURES_MOVE, census["futures"]
    )
    jumps_with_chain = jumps.join(
        prefilter_by_keys(chain_moves, jumps, SYMBOL_TS_KEYS), SYMBOL_TS_KEYS
    )
    return (
        join_aggregate(
            prefilter_by_keys(futures_moves, jumps, SYMBOL_TS_KEYS),
            jumps_with_chain,
            SYMBOL_TS_KEYS,
        )
        .withColumn(SPOT_MOVE, explode("extremes"))
        .filter(limits.alone(SPOT_MOVE))
        .select(*SYMBOL_TS_KEYS)
        .distinct()
    )


def classify_spikes(
    spot: DataFrame,
    futures: DataFrame,
    chain_moves: DataFrame,
    limits: MoveLimits = DEFAULT_MOVE_LIMITS,
) -> DataFrame:
    """Classify each spot jump at a snapshot time as ``real``, ``bad_spot`` or ``uncertain``."""
    is_confirmed = limits.agree(SPOT_MOVE, FUTURES_MOVE) & limits.agree(
        SPOT_MOVE, OPTIONS_MOVE
    )
    verdict = when(is_confirmed, "real").when(limits.alone(SPOT_MOVE), "bad_spot")
    jumps = stage(
        join_spot_futures_deltas(spot, futures).filter(limits.jumped(SPOT_MOVE))
    )
    return jumps.join(
        prefilter_by_keys(chain_moves, jumps, SYMBOL_TS_KEYS), SYMBOL_TS_KEYS
    ).select(
        "spot_seq",
        "futures_seq",
        *SYMBOL_TS_KEYS,
        *_rounded_moves(),
        _default_to_uncertain(verdict)
    )


def attribute_spikes(
    spot: DataFrame,
    futures: DataFrame,
    quotes: DataFrame,
    horizons: Sequence[int] = (5, 15),
    limits: MoveLimits = DEFAULT_MOVE_LIMITS,
) -> DataFrame:
    """Compare all three markets over the same horizons and attribute jumps to the outlier market.

    The other checks compare a one-minute bar move with a five-minute option chain move. Matching
    horizons allow a spike to be attributed to futures or options as well as spot.
    """
    horizon_keys = [*SYMBOL_TS_KEYS, "horizon_min"]

    def compute_bar_moves(
        bars: DataFrame, close_col: str, output_col: str
    ) -> DataFrame:
        levels = deduplicate_latest(
            drop_null_timestamps(bars), SYMBOL_TS_KEYS, close_col
        ).withColumnRenamed(close_col, "level")
        return _compute_horizon_moves(levels, ["symbol"], horizons).withColumnRenamed(
            "value", output_col
        )

    call, put = (
        max_by("close_px", when(side, col("seq"))) for side in (is_call(), is_put())
    )
    synthetics = (
        filter_pairable_quotes(quotes)
        .groupBy(*STRIKE_KEYS, "ts")
        .agg((call - put).alias("level"))
    )
    strike_moves = _compute_horizon_moves(synthetics, STRIKE_KEYS, horizons)
    snapshots = drop_null_timestamps(quotes).withColumn("horizon_min", lit(0))
    chain_moves = (
        rank_values(
            strike_moves.selectExpr(*horizon_keys, "value", "1 AS weight"),
            horizon_keys,
            snapshots,
        )
        .groupBy(*horizon_keys)
        .agg(*interpolated_quantiles({OPTIONS_MOVE: 0.5}))
    )

    verdict = when(
        limits.agree(SPOT_MOVE, FUTURES_MOVE)
        & limits.agree(SPOT_MOVE, OPTIONS_MOVE)
        & limits.agree(FUTURES_MOVE, OPTIONS_MOVE),
        "real",
    )
    for market, move_col in zip(("spot", "futures", "options"), MOVES, strict=True):
        verdict = verdict.when(limits.alone(move_col), market)
    return (
        chain_moves.join(
            compute_bar_moves(spot, PRICE_OHLC.close, SPOT_MOVE), horizon_keys
        )
        .join(
            compute_bar_moves(futures, NEAR_MONTH_OHLC.close, FUTURES_MOVE),
            horizon_keys,
        )
        .filter(
            limits.jumped(SPOT_MOVE)
            | limits.jumped(FUTURES_MOVE)
            | limits.jumped(OPTIONS_MOVE)
        )
        .select(*horizon_keys, *_rounded_moves(), _default_to_uncertain(verdict))
    )


def _compute_horizon_moves(
    levels: DataFrame, keys: Sequence[str], horizons: Sequence[int]
) -> DataFrame:
    """Compute the change in ``level`` over exactly ``horizon_min`` minutes as ``value``.

    Only timestamps with the same grid offset can be a horizon apart, so the window is partitioned
    by offset. With one level per key and timestamp, the date range bounds the partition size even
    for hot keys.
    """
    ts, level = col("ts"), col("level")
    step = math.gcd(MINUTES_PER_DAY, *horizons)
    window = Window.partitionBy(*keys, "offset").orderBy(ts)

    def compute_move(horizon: int) -> Column:
        start_ts = ts - minutes(horizon)
        candidates = [
            when(
                F.lag(ts, lag).over(window) == start_ts, F.lag(level, lag).over(window)
            )
            for lag in range(horizon // step, 0, -1)
        ]
        change = level - coalesce(*candidates)
        return struct(lit(horizon).alias("horizon_min"), change.alias("value"))

    return (
        levels.withColumn("offset", ts - floor_to_minutes(ts, step))
        .withColumn("moves", array(*map(compute_move, horizons)))
        .select(*keys, ts, inline("moves"))
        .filter(col("value").isNotNull())
    )


def _rounded_moves() -> list[Column]:
    return [F.round(move_col, 4).alias(move_col) for move_col in MOVES]


def _default_to_uncertain(verdict: Column) -> Column:
    return verdict.otherwise("uncertain").alias("verdict")
