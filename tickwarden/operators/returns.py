"""Returns of raw spot closes, in time order across days, used to calibrate the spike threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lag, lit, struct

from tickwarden.functions.prices import simple_return
from tickwarden.operators.frames import SYMBOL_TS_KEYS, drop_null_timestamps
from tickwarden.operators.ordering import TIME_ORDER
from tickwarden.operators.series import Series

LOOKBACKS = (1, 2, 3, 5)


def return_spikes(bars: DataFrame, threshold: float = 0.005) -> DataFrame:
    """Find bars whose absolute return from the previous bar exceeds ``threshold``."""
    closes = drop_null_timestamps(bars).select("seq", *SYMBOL_TS_KEYS, "close_px")
    bar_return = simple_return(col("close_px"), col("prev_close"))
    return (
        Series.plan(closes, ["symbol"], TIME_ORDER)
        .with_previous(closes, {"prev_close": "close_px"})
        .select(
            "seq", *SYMBOL_TS_KEYS, "prev_close", "close_px", bar_return.alias("ret")
        )
        .filter(F.abs("ret") > threshold)
        .withColumn("over_1pct", F.abs("ret") > 0.01)
    )


def return_matrix(bars: DataFrame, lookbacks: Sequence[int] = LOOKBACKS) -> DataFrame:
    """Compute each bar's absolute n-bar return as ``ret_<n>b`` for every lookback n."""
    close = col("close_px")

    def add_returns(df: DataFrame, window: WindowSpec) -> DataFrame:
        lagged_closes = {
            lookback: lag(close, lookback).over(window) for lookback in lookbacks
        }
        return df.withColumns(
            {
                f"ret_{lookback}b": F.abs(simple_return(close, lagged))
                for lookback, lagged in lagged_closes.items()
            }
        )

    closes = drop_null_timestamps(bars).select("seq", *SYMBOL_TS_KEYS, "close_px")
    return Series.plan(closes, ["symbol"], TIME_ORDER).slide(
        closes, add_returns, max(lookbacks)
    )


def count_threshold_breaches(
    bars: DataFrame,
    lookbacks: Sequence[int] = LOOKBACKS,
    thresholds_bp: Sequence[int] = (100, 50),
) -> DataFrame:
    """Count absolute returns at or above each basis-point threshold, per symbol and lookback."""
    count_structs = [
        struct(
            lit(lookback).alias("lookback"),
            lit(threshold).alias("threshold_bp"),
            count(f"ret_{lookback}b").alias("n_returns"),
            count_if(col(f"ret_{lookback}b") >= threshold / 10_000).alias("n_hits"),
        )
        for lookback in lookbacks
        for threshold in thresholds_bp
    ]
    counts = (
        return_matrix(bars, lookbacks)
        .groupBy("symbol")
        .agg(array(*count_structs).alias("cells"))
    )
    return counts.select("symbol", inline("cells"))
