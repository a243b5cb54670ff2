"""Latency statistics from the API access log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tickwarden.functions.clock import floor_to_minutes
from tickwarden.operators.quantiles import (
    interpolated_quantiles,
    rank_values,
    approx_quantiles,
)

QUANTILES = {"median_ms": 0.5, "p99_ms": 0.99}


def _get_call_latencies(access_log: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate completed calls and add the latency per requested timestamp as ``value``."""
    return (
        access_log.filter("latency_ms IS NOT NULL AND n_timestamps > 0")
        .select("call_id", "api_name", "n_timestamps", "latency_ms", *extra_cols)
        .distinct()
        .withColumn("value", col("latency_ms") / col("n_timestamps"))
        .drop("call_id")
    )


def latency_summary(access_log: DataFrame) -> DataFrame:
    """Compute the call count, exact median and p99 latency, and total time per API."""
    calls = _get_call_latencies(access_log).withColumn("weight", lit(1))
    return (
        rank_values(calls, ["api_name"], sized_like=access_log)
        .groupBy("api_name")
        .agg(
            F.sum("weight").alias("n_calls"),
            F.sum("n_timestamps").alias("total_timestamps"),
            *interpolated_quantiles(QUANTILES),
            F.sum("latency_ms").alias("total_ms"),
        )
    )


def compute_hourly_latency(access_log: DataFrame) -> DataFrame:
    """Compute the approximate median and p99 latency per API and hour."""
    return (
        _get_call_latencies(access_log, "started_at")
        .groupBy(
            "api_name", floor_to_minutes(col("started_at"), 60).alias("hour_start")
        )
        .agg(count("*").alias("n_calls"), *approx_quantiles(QUANTILES))
    )
