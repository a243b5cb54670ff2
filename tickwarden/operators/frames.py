"""DataFrame helpers shared across operators."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, lit, max_by, when

from tickwarden.functions.clock import date_of

SYMBOL_TS_KEYS = ["symbol", "ts"]
SYMBOL_DAY_KEYS = ["symbol", "trade_date"]
STRIKE_KEYS = ["symbol", "expiry", "strike"]


def drop_null_timestamps(df: DataFrame) -> DataFrame:
    """Drop rows where ``ts`` is null."""
    return df.filter(col("ts").isNotNull())


def with_trade_date(df: DataFrame) -> DataFrame:
    """Derive ``trade_date`` from ``ts``, dropping rows with a null timestamp."""
    return drop_null_timestamps(df).withColumn("trade_date", date_of("ts"))


def filter_flagged(df: DataFrame) -> DataFrame:
    """Return rows flagged with at least one anomaly."""
    return df.filter(col("anomaly_code") > 0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(
    label_col: str, dfs: Mapping[str, DataFrame], *columns: str
) -> DataFrame:
    """Union ``columns`` (default: all) of each DataFrame, prepending its name as ``label_col``."""
    selected_cols = columns or ("*",)
    return union_all(
        df.select(lit(name).alias(label_col), *selected_cols)
        for name, df in dfs.items()
    )


def deduplicate_latest(
    df: DataFrame, keys: Sequence[str], *value_cols: str
) -> DataFrame:
    """Deduplicate by key, keeping the values (including nulls) of the last row to arrive.

    Using an aggregate lets Spark combine duplicates map-side, before the shuffle.
    """
    return df.groupBy(*keys).agg(
        *[max_by(name, "seq").alias(name) for name in value_cols]
    )


def get_latest_spot_closes(spot: DataFrame) -> DataFrame:
    """Return the last received close per symbol and timestamp as ``spot_close``."""
    return deduplicate_latest(
        drop_null_timestamps(spot), SYMBOL_TS_KEYS, "close_px"
    ).toDF(*SYMBOL_TS_KEYS, "spot_close")


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to an aggregate on its grouping keys in a way that lets Spark split hot keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle
    and no downstream step relies on its partitioning. A plain join on these keys would fail both
    conditions.
    """
    left, right = (side.withColumn("_hash", F.hash(*keys)) for side in (df, agg_df))
    return left.join(right, ["_hash", *keys], how).drop("_hash")


def outer_join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join to an aggregate, using an anti and a left join so Spark can split hot keys."""
    unmatched = agg_df.join(df.select(*keys).distinct(), list(keys), "left_anti")
    return union_all([unmatched, join_aggregate(df, agg_df, keys, "left")])


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark limits each
    task to ``n`` rows per key before the shuffle, so key skew is not a concern.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def find_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return rows matching any violation predicate, with the rule names in ``broken_rules``."""
    violated_rules = array(
        *[when(is_violated, name) for name, is_violated in rules.items()]
    )
    has_violation = reduce(operator.or_, rules.values())
    return df.filter(has_violation).withColumn(
        "broken_rules", array_compact(violated_rules)
    )
