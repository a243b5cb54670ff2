"""Quantiles that scale to groups of any size.

Spark's ``percentile`` holds a group's values in one task's memory. The exact quantiles here rank
values with a running sum instead, which ``Series`` distributes across tasks for a large group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    log1p,
    percentile_approx,
    posexplode,
    signum,
    when,
)

from tickwarden.operators.crowding import Census, is_skewed
from tickwarden.operators.ordering import Ordering
from tickwarden.operators.series import Series
from tickwarden.storage.scratch import stage


def _value_buckets(_: int) -> list[Column]:
    signed_log = signum("value") * log1p(F.abs("value"))
    return [floor(signed_log * float(2**bits)) for bits in (10, 20, 30, 40, 50)]


VALUE_ORDER = Ordering(("value",), _value_buckets)


def rank_values(
    df: DataFrame, keys: Sequence[str], sized_like: DataFrame | Census | None = None
) -> DataFrame:
    """Add ``weight_before`` and ``total_weight`` to a DataFrame of keys, ``value`` and ``weight``.

    ``weight_before`` is the cumulative weight of the key's smaller values. Any other columns must
    be additive, because equal values in a large group are merged. ``sized_like`` is used to detect
    skew: a DataFrame, or its key statistics, that is cheaper to scan than ``df`` and has about as
    many rows per key or more.
    """
    if isinstance(sized_like, Census):
        skewed = not sized_like.fits(keys)
    else:
        skewed = is_skewed(df if sized_like is None else sized_like, keys)
    series = Series.uncut(keys, VALUE_ORDER)
    if skewed:
        sum_cols = [column for column in df.columns if column not in (*keys, "value")]
        merged = df.groupBy(*keys, "value").agg(
            *[F.sum(name).alias(name) for name in sum_cols]
        )
        df = stage(merged)
        series = Series.plan(df, keys, VALUE_ORDER)
    with_total = series.with_totals(
        series.gather(df), {"total_weight": F.sum("weight")}
    )
    return series.with_sum_before(with_total, "weight_before", col("weight"))


def _value_at(position: Column) -> Column:
    return F.min(when(col("weight_before") + col("weight") > position, col("value")))


def interpolated_quantiles(probabilities: Mapping[str, float]) -> list[Column]:
    """Build exact quantile aggregates over ranked values with frequency weights.

    For n ascending values indexed from 0, quantile p lies at p * (n - 1), interpolated linearly.
    """

    def quantile(probability: float) -> Column:
        position = probability * (col("total_weight") - 1)
        fraction = F.max(position - floor(position))
        lower = _value_at(floor(position))
        upper = _value_at(ceil(position))
        return lower * (1 - fraction) + upper * fraction

    return [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]


def weighted_median() -> Column:
    """Aggregate ranked values to their median, which minimises the weighted absolute deviation."""
    return _value_at(col("total_weight") / 2)


def weighted_absolute_deviation() -> Column:
    """Aggregate ranked values to their total weighted distance from the weighted median."""
    signed_weight = expr(
        "IF(weight_before + weight > total_weight / 2, weight, -weight)"
    )
    return F.abs(
        F.sum(signed_weight * col("value")) - weighted_median() * F.sum(signed_weight)
    )


def approx_quantiles(
    probabilities: Mapping[str, float], accuracy: int = 10_000
) -> list[Column]:
    """Build quantile aggregates over unranked ``value`` from one sketch (rank error 1/accuracy)."""
    sketch = percentile_approx("value", list(probabilities.values()), accuracy)
    return [sketch[index].alias(name) for index, name in enumerate(probabilities)]


def approx_weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    n_points: int = 1_000,
) -> DataFrame:
    """Compute ``n_values`` and quantiles of ``value`` per key, given a positive integer ``weight``.

    Spark's sketch does not support weights, so one sketch is built per bit of the weight. Each is
    sampled at ``n_points`` evenly spaced percentiles, and only those samples are sorted. The rank
    error is about 0.6 / ``n_points``.
    """
    set_bits = expr(
        "filter(sequence(0, length(bin(weight)) - 1), digit -> getbit(weight, digit) = 1)"
    )
    percentiles = ", ".join(f"{(point + 0.5) / n_points}D" for point in range(n_points))
    sketch = expr(f"approx_percentile(value, array({percentiles}), {10 * n_points})")
    samples = (
        df.select(*keys, "value", explode(set_bits).alias("digit"))
        .groupBy(*keys, "digit")
        .agg(expr("count(*) * shiftleft(1L, digit) AS weight"), sketch.alias("sketch"))
        .select(*keys, "weight", posexplode("sketch").alias("point", "value"))
    )
    window = Window.partitionBy(*keys)
    weight_sum = F.sum(col("weight").cast("double"))
    ranked = samples.withColumn(
        "rank", weight_sum.over(window.orderBy("value")) / weight_sum.over(window)
    )
    return ranked.groupBy(*keys).agg(
        expr("sum(weight) FILTER (WHERE point = 0) AS n_values"),
        *[
            F.min(when(col("rank") >= probability, col("value"))).alias(name)
            for name, probability in probabilities.items()
        ],
    )
