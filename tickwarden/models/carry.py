"""Estimate each symbol's implied cost of carry from its spot and futures prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tickwarden.functions.clock import time_to_expiry
from tickwarden.functions.parity import DEFAULT_PARITY_MODEL, ParityModel
from tickwarden.operators.basis import join_latest_closes
from tickwarden.operators.quantiles import (
    weighted_absolute_deviation,
    rank_values,
    weighted_median,
)


def fit_carry_rate(
    spot: DataFrame, futures: DataFrame, model: ParityModel = DEFAULT_PARITY_MODEL
) -> DataFrame:
    """Fit the rate c that minimises the mean of abs(ln(futures / spot) - c * t) per symbol.

    Absolute error makes the fit robust to bad ticks. With y = ln(futures / spot), each error equals
    t * abs(y / t - c), so the optimal rate is exactly the median of y / t weighted by t.
    """
    rates = (
        join_latest_closes(spot, futures)
        .withColumn("t", time_to_expiry(col("ts"), col("near_month_expiry")))
        .filter("t > 0 AND close_px > 0 AND near_month_close > 0")
        .withColumn("value", expr("ln(near_month_close / close_px) / t"))
        .selectExpr("symbol", "value", "t AS weight", "1 AS points")
    )
    n_points = F.sum("points")
    default_error = col("weight") * F.abs(col("value") - model.carry_rate)
    return (
        rank_values(rates, ["symbol"], sized_like=spot)
        .groupBy("symbol")
        .agg(
            n_points.alias("n_points"),
            weighted_median().alias("carry_rate"),
            (weighted_absolute_deviation() / n_points).alias("fitted_loss"),
            (F.sum(default_error) / n_points).alias("default_loss"),
        )
    )
