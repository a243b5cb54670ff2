"""Option chain operators: call-put pairs and the implied move of the underlying."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    when,
)

from tickwarden.functions.prices import is_call, is_call_or_put, is_put
from tickwarden.operators.crowding import Census, get_max_group_rows, salted_join
from tickwarden.operators.frames import (
    SYMBOL_TS_KEYS,
    STRIKE_KEYS,
    drop_null_timestamps,
)
from tickwarden.operators.ordering import order_by_time
from tickwarden.operators.quantiles import interpolated_quantiles, rank_values
from tickwarden.operators.series import Series
from tickwarden.storage.scratch import stage

STRIKE_TS_KEYS = ["symbol", "expiry", "ts", "strike"]
CONTRACT_KEYS = [*STRIKE_KEYS, "side"]

# Aggregates per strike and snapshot that are attached to each quote.
_SNAPSHOT_AGGREGATES = {
    "n_calls": "count_if(is_call)",
    "first_call": "min_by(close_px, IF(is_call, seq, NULL))",
    "n_puts": "count_if(NOT is_call)",
    "first_put": "min_by(close_px, IF(is_call, NULL, seq))",
    "last_put": "max_by(close_px, IF(is_call, NULL, seq))",
}


def filter_pairable_quotes(quotes: DataFrame) -> DataFrame:
    """Keep calls and puts with a non-null timestamp and strike."""
    return drop_null_timestamps(quotes).filter(
        col("strike").isNotNull() & is_call_or_put()
    )


def get_pair_join_keys(match_expiry: bool) -> list[str]:
    """Return the join keys for pairing calls with puts."""
    return [key for key in STRIKE_TS_KEYS if match_expiry or key != "expiry"]


def pair_calls_puts(quotes: DataFrame, match_expiry: bool = True) -> DataFrame:
    """Join calls to puts on strike and snapshot, and compute each pair's ``synthetic`` future.

    Duplicate quotes fan out the join. If ``match_expiry`` is false, a call also pairs with puts
    of other expiries, and ``expiry`` comes from the call.
    """
    join_keys = get_pair_join_keys(match_expiry)
    calls = quotes.filter(is_call()).selectExpr(
        *STRIKE_TS_KEYS, "seq AS call_seq", "close_px AS close_ce"
    )
    puts = quotes.filter(is_put()).selectExpr(
        *join_keys, "seq AS put_seq", "close_px AS close_pe"
    )
    return (
        calls.join(puts, join_keys)
        .select("call_seq", "put_seq", *STRIKE_TS_KEYS, "close_ce", "close_pe")
        .withColumn("synthetic", expr("close_ce - close_pe"))
    )


def compute_distinct_synthetics(quotes: DataFrame) -> DataFrame:
    """Compute the synthetic futures per strike and snapshot, with pair counts in ``n_pairs``.

    Identical quotes are aggregated before the join to avoid fan-out. Strikes with many distinct
    prices in a snapshot are salted to distribute their pairs across tasks.
    """
    valid_quotes = (
        filter_pairable_quotes(quotes)
        .select(*STRIKE_TS_KEYS, "side", "close_px")
        .dropna()
    )
    price_counts = stage(valid_quotes.groupBy(*valid_quotes.columns).count())
    pair_count = (count_if(is_call()).cast("double") * count_if(is_put())).alias(
        "pairs"
    )
    skewed_keys = price_counts.groupBy(*STRIKE_TS_KEYS).agg(pair_count)
    skewed_keys = stage(
        skewed_keys.filter(col("pairs") > get_max_group_rows(quotes.sparkSession))
    )
    with_pair_counts = price_counts.join(skewed_keys, STRIKE_TS_KEYS, "left")
    calls, puts = (
        with_pair_counts.filter(side)
        .drop("side")
        .withColumnsRenamed({"close_px": name, "count": f"n_{name}s"})
        for side, name in ((is_call(), "call"), (is_put(), "put"))
    )
    return salted_join(calls, puts, STRIKE_TS_KEYS, "pairs").selectExpr(
        *STRIKE_TS_KEYS, "call - put AS synthetic", "n_calls * n_puts AS n_pairs"
    )


def compute_synthetic_extremes(
    quotes: DataFrame, match_expiry: bool = True
) -> DataFrame:
    """Compute the minimum and maximum synthetic future per strike and snapshot."""
    call, put = (when(side, col("close_px")) for side in (is_call(), is_put()))
    extremes = array_distinct(array(F.min(call) - F.max(put), F.max(call) - F.min(put)))
    ranges = (
        filter_pairable_quotes(quotes)
        .groupBy(*get_pair_join_keys(match_expiry))
        .agg(extremes.alias("synthetic"))
    )
    return ranges.withColumn("synthetic", explode("synthetic"))


def compute_synthetic_changes(
    quotes: DataFrame, census: Census | None = None
) -> DataFrame:
    """Compute the change in each strike's synthetic future between consecutive call-put pairs.

    A strike's pairs are ordered by time, call and put. A snapshot with m calls and n puts has
    m * n pairs but only m + n - 1 distinct transitions, each of which maps to one quote:

    * the first put: from the last pair of the previous snapshot to the first pair of this one;
    * each later put: from the previous put, once for each of the m calls;
    * each call after the first: from the previous call and last put to this call and the first put.

    Returns symbol, ts, the change as ``value``, the number of pairs it represents as ``n_pairs``,
    and the number of those with a non-null change as ``weight``.
    """
    snapshot_aggs = {
        name: expr(agg_sql) for name, agg_sql in _SNAPSHOT_AGGREGATES.items()
    }
    lag_columns = {
        f"previous_{name}": name for name in ("ts", "is_call", "close_px", "last_pair")
    }
    legs = filter_pairable_quotes(quotes).select(
        *STRIKE_KEYS, "ts", is_call().alias("is_call"), "seq", "close_px"
    )
    series = Series.plan(legs, STRIKE_KEYS, order_by_time("is_call", "seq"), census)
    paired = (
        series.with_totals(series.gather(legs), snapshot_aggs, by=["ts"])
        .filter("n_calls > 0 AND n_puts > 0")
        .withColumn("last_pair", expr("close_px - last_put"))
    )
    # Puts sort before calls in a snapshot. ``opens_call`` marks transitions to a call's first pair.
    transitions = series.with_previous(paired, lag_columns).selectExpr(
        *STRIKE_TS_KEYS,
        "is_call",
        "IF(is_call, previous_is_call, NOT ts <=> previous_ts) AS opens_call",
        "IF(is_call, close_px - first_put, first_call - close_px) - previous_last_pair AS value",
        "IF(n_puts > 1, double(n_calls) * n_puts, NULL) AS pairs",
        "IF(n_puts > 1, close_px, NULL) AS price",
        "IF(n_puts > 1, previous_close_px, NULL) AS previous_price",
    )
    transitions = stage(transitions.filter("opens_call OR pairs IS NOT NULL"))
    first_pair_changes = transitions.filter("opens_call").selectExpr(
        *SYMBOL_TS_KEYS, "value", "1L AS n_pairs"
    )
    changes = first_pair_changes.unionByName(
        _compute_duplicate_put_changes(transitions.filter("pairs IS NOT NULL"))
    )
    return changes.withColumn("weight", expr("IF(value IS NULL, 0L, n_pairs)"))


def _compute_duplicate_put_changes(duplicates: DataFrame) -> DataFrame:
    """Compute the changes between consecutive duplicate puts for each call in the snapshot.

    The call price cancels out only up to floating-point rounding, and the last bit can affect a
    comparison. Each change is therefore computed per distinct call price, and equal results are
    aggregated immediately.
    """
    calls = (
        duplicates.filter("is_call")
        .groupBy(*STRIKE_TS_KEYS, "pairs", col("price").alias("call"))
        .agg(count("*").alias("n_calls"))
    )
    put_transitions = (
        duplicates.filter("NOT is_call AND NOT opens_call")
        .groupBy(*STRIKE_TS_KEYS, "pairs", "price", "previous_price")
        .agg(count("*").alias("n_steps"))
    )
    return (
        salted_join(calls, put_transitions, STRIKE_TS_KEYS, "pairs")
        .groupBy(
            *SYMBOL_TS_KEYS, expr("(call - price) - (call - previous_price) AS value")
        )
        .agg(expr("sum(n_calls * n_steps) AS n_pairs"))
    )


def compute_synthetic_delta(
    quotes: DataFrame, census: Census | None = None
) -> DataFrame:
    """Estimate the move of the underlying as the median synthetic change across all strikes.

    Time decay cancels out of call minus put, and the median is robust to strikes with stale prints.
    """
    census = census or Census.take(quotes)
    ranked = rank_values(
        compute_synthetic_changes(quotes, census), SYMBOL_TS_KEYS, sized_like=census
    )
    return ranked.groupBy(*SYMBOL_TS_KEYS).agg(
        F.sum("n_pairs").alias("n_pairs"),
        F.sum("weight").alias("n_changes"),
        *interpolated_quantiles({"delta_o": 0.5}),
    )
