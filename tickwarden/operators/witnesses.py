"""Confirm candidate bar anomalies by put-call parity without joining every call to every put.

A call-put pair from the same minute confirms a candidate if call minus put is within tolerance of
the value implied by the reference market, but not of the value implied by the suspect market.
The confirming values form an interval, which allows two optimizations that keep the result exact:

* Among prices spanning less than the interval width, only the minimum and maximum matter.
* A call only needs to be joined to puts in the price band that can place the pair in the interval.

Runtime is therefore linear in the number of conflicting duplicate quotes for a strike.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    when,
)

from tickwarden.functions.parity import ParityModel
from tickwarden.functions.prices import is_call
from tickwarden.operators.chain import get_pair_join_keys, filter_pairable_quotes
from tickwarden.operators.frames import SYMBOL_TS_KEYS, join_aggregate
from tickwarden.operators.sifting import prefilter_by_keys
from tickwarden.session import get_shuffle_partitions
from tickwarden.storage.scratch import stage

# Well above the relative rounding error of the parity formulas.
_ROUNDING_TOLERANCE = 1e-9


def confirm_candidates(
    candidates: DataFrame, quotes: DataFrame, model: ParityModel
) -> DataFrame:
    """Return the candidates whose ``market`` is confirmed as the outlier by a call-put pair.

    The result may contain duplicates. Candidates are salted so that a minute with many candidates
    and strikes is distributed across tasks.
    """
    num_partitions = get_shuffle_partitions(quotes.sparkSession)
    candidates = stage(
        candidates.withColumn(
            "salt", pmod(F.hash(*candidates.columns), lit(num_partitions))
        )
    )
    join_keys = get_pair_join_keys(model.match_expiry)
    salted_keys = [*SYMBOL_TS_KEYS, "salt"]
    prices = _select_bucket_extremes(
        prefilter_by_keys(quotes, candidates, SYMBOL_TS_KEYS),
        _compute_minute_scales(candidates, model),
        join_keys,
    )
    calls = prices.filter("is_call").select(
        *join_keys,
        "band_width",
        col("price").alias("call"),
        explode("salts").alias("salt"),
    )
    puts = prices.filter("NOT is_call").select(
        *join_keys, _price_bucket(col("price")).alias("band"), col("price").alias("put")
    )

    reference_price = when(col("market") == "spot", col("near_close")).otherwise(
        model.forward()
    )
    fair_value = model.fair_synthetic(reference_price)
    margin = col("band_width") / 4
    bands = array(
        *[
            _price_bucket(col("call") - (fair_value + offset))
            for offset in (margin, -margin)
        ]
    )
    return (
        candidates.repartition(num_partitions, *salted_keys)
        .join(calls.repartition(num_partitions, *salted_keys), salted_keys)
        .withColumn("band", explode(array_distinct(bands)))
        .join(puts, [*join_keys, "band"])
        .withColumn("synthetic", expr("call - put"))
        .filter(model.outvoted_market() == col("market"))
        .select(*candidates.columns)
    )


def _compute_minute_scales(candidates: DataFrame, model: ParityModel) -> DataFrame:
    """Aggregate per symbol and minute: minimum interval width, maximum tolerance and magnitudes."""
    tolerance = model.option_limit()
    discount = col("discount")
    price_level = (
        greatest(F.abs("near_close"), F.abs(model.forward())) * discount + tolerance + 1
    )
    return (
        candidates.filter(tolerance >= 0)
        .groupBy(*SYMBOL_TS_KEYS)
        .agg(
            F.min(
                least(2 * tolerance, F.abs(model.spot_futures_error()) * discount)
            ).alias("width"),
            F.max(tolerance).alias("limit"),
            F.max(price_level).alias("level"),
            F.max(discount).alias("discount"),
            sort_array(collect_set("salt")).alias("salts"),
        )
    )


def _select_bucket_extremes(
    quotes: DataFrame, scales: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the min and max price per option side in buckets of half the interval width."""
    price = col("close_px")
    bucket_width = col("width") / 2
    rounding_margin = _ROUNDING_TOLERANCE * (
        col("level") + F.abs(col("strike") * col("discount"))
    )
    can_bucket = bucket_width > rounding_margin + _ROUNDING_TOLERANCE * F.abs(price)
    bucket = when(can_bucket, floor(price / bucket_width) * bucket_width).otherwise(
        price
    )
    return (
        join_aggregate(
            filter_pairable_quotes(quotes).filter(price.isNotNull()),
            scales,
            SYMBOL_TS_KEYS,
        )
        .groupBy(
            *join_keys,
            "salts",
            is_call().alias("is_call"),
            (4 * (col("limit") + rounding_margin)).alias("band_width"),
            bucket.alias("cell"),
        )
        .agg(array_distinct(array(F.min(price), F.max(price))).alias("price"))
        .withColumn("price", explode("price"))
    )


def _price_bucket(price: Column) -> Column:
    return floor(price / col("band_width"))
