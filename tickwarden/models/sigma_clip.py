"""Estimate the typical daily futures basis by iterative sigma clipping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, min_by, sqrt, try_divide

from tickwarden.operators.basis import join_latest_closes
from tickwarden.operators.frames import (
    SYMBOL_DAY_KEYS,
    with_trade_date,
    join_aggregate,
    union_all,
)
from tickwarden.storage.scratch import stage


def basis_sigma_clip(
    spot: DataFrame, futures: DataFrame, sigmas: float = 3.0
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of the basis per symbol and day.

    Each iteration drops values more than ``sigmas`` sample standard deviations from the mean of the
    remaining values. It uses two partial aggregations, so a day may be of any size, and reads only
    the days that had outliers in the previous iteration.
    """
    remaining = stage(
        with_trade_date(join_latest_closes(spot, futures))
        .selectExpr(*SYMBOL_DAY_KEYS, "near_month_close - close_px AS basis")
        .filter("basis IS NOT NULL")
    )
    threshold = sigmas * col("std")
    iteration_stats = [stage(_spread(remaining))]
    while not (
        unconverged := iteration_stats[-1].filter(col("farthest") > threshold)
    ).isEmpty():
        inliers = remaining.join(unconverged, SYMBOL_DAY_KEYS).filter(
            expr("abs(basis - mean)") <= threshold
        )
        remaining = stage(inliers.select(*remaining.columns))
        iteration_stats.append(stage(_spread(remaining)))
    return (
        union_all(iteration_stats)
        .groupBy(*SYMBOL_DAY_KEYS)
        .agg(
            F.max("n_kept").alias("n_values"),
            (F.max("n_kept") - F.min("n_kept")).alias("n_removed"),
            (count("*") - 1).cast("int").alias("n_rounds"),
            min_by("mean", "n_kept").alias("mean_basis"),
            min_by("std", "n_kept").alias("std_basis"),
        )
    )


def _spread(basis_df: DataFrame) -> DataFrame:
    """Compute each day's count, mean, sample standard deviation and maximum distance from the mean.

    The mean is computed in a separate pass. Spark's one-pass ``stddev`` accumulates rounding error
    at every row, which could misclassify a value that lies exactly on the threshold.
    """
    means = basis_df.groupBy(*SYMBOL_DAY_KEYS).agg(avg("basis").alias("mean"))
    distance = expr("abs(basis - mean)")
    return (
        join_aggregate(basis_df, means, SYMBOL_DAY_KEYS)
        .groupBy(*SYMBOL_DAY_KEYS)
        .agg(
            count("*").alias("n_kept"),
            F.max("mean").alias("mean"),
            sqrt(try_divide(F.sum(distance * distance), count("*") - 1)).alias("std"),
            F.max(distance).alias("farthest"),
        )
    )
