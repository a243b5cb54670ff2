"""Profiling reports that compare the raw feeds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tickwarden.functions.prices import (
    NEAR_MONTH_OHLC,
    PRICE_OHLC,
    is_call,
    is_call_or_put,
    is_put,
)
from tickwarden.operators.chain import CONTRACT_KEYS
from tickwarden.operators.frames import (
    SYMBOL_TS_KEYS,
    SYMBOL_DAY_KEYS,
    with_trade_date,
    union_with_label,
    deduplicate_latest,
    drop_null_timestamps,
    top_n_per_key,
)
from tickwarden.operators.ordering import ARRIVAL_ORDER
from tickwarden.operators.series import Series
from tickwarden.sources.tables import Markets

Feeds = Mapping[str, DataFrame]


def check_raw_alignment(feeds: Feeds) -> DataFrame:
    """Count backward time jumps (in arrival order) and duplicate timestamps per source file.

    Option chain rows share timestamps by design, so ``options`` always reports zero duplicates.
    """
    file_keys = ["feed", "symbol", "source_file"]
    df = union_with_label(
        "feed", feeds, "symbol", "source_file", "seq", "ts"
    ).withColumn("untimed", col("ts").isNull())
    ordering_stats = (
        Series.plan(df, [*file_keys, "untimed"], ARRIVAL_ORDER)
        .with_previous(df, {"previous_ts": "ts"})
        .groupBy(*file_keys)
        .agg(
            count("*").alias("n_rows"),
            count_if("untimed").alias("n_null_ts"),
            count_if(col("ts") < col("previous_ts")).alias("n_backward"),
        )
    )
    duplicate_counts = (
        drop_null_timestamps(df.filter(col("feed") != "options"))
        .groupBy(*file_keys)
        .agg((count("*") - count_distinct("ts")).alias("n_duplicates"))
    )
    return (
        ordering_stats.join(duplicate_counts, file_keys, "left")
        .fillna(0, ["n_duplicates"])
        .withColumn("is_sorted", col("n_backward") == 0)
        .withColumn("status", expr("IF(is_sorted AND n_duplicates = 0, 'OK', 'ISSUE')"))
    )


def count_days_covered(feeds: Feeds) -> DataFrame:
    """Count the days covered, and the days found only in other feeds, per symbol and feed."""
    daily_counts = (
        with_trade_date(union_with_label("feed", feeds, *SYMBOL_TS_KEYS))
        .groupBy(*SYMBOL_DAY_KEYS)
        .agg(*[count_if(col("feed") == feed).alias(feed) for feed in feeds])
    )

    def aggregate_coverage(feed: str) -> Column:
        covered_date = when(col(feed) > 0, col("trade_date"))
        return struct(
            lit(feed).alias("feed"),
            F.sum(feed).alias("n_rows"),
            count(covered_date).alias("n_days"),
            F.min(covered_date).alias("first_date"),
            F.max(covered_date).alias("last_date"),
            count_if(covered_date.isNull()).alias("n_days_lacking"),
        )

    coverage = daily_counts.groupBy("symbol").agg(
        array(*map(aggregate_coverage, feeds)).alias("covers")
    )
    return coverage.select("symbol", inline("covers"))


def check_timestamp_sync(spot: DataFrame, futures: DataFrame) -> DataFrame:
    """Count each symbol's distinct timestamps in spot, in futures, in both and in only one."""
    in_spot = col("spot")
    in_futures = col("futures")
    return (
        drop_null_timestamps(
            union_with_label(
                "feed", {"spot": spot, "futures": futures}, *SYMBOL_TS_KEYS
            )
        )
        .groupBy(*SYMBOL_TS_KEYS)
        .agg(
            *[bool_or(col("feed") == feed).alias(feed) for feed in ("spot", "futures")]
        )
        .groupBy("symbol")
        .agg(
            count_if(in_spot).alias("n_spot"),
            count_if(in_futures).alias("n_futures"),
            count_if(in_spot & in_futures).alias("n_common"),
            count_if(~in_futures).alias("n_spot_only"),
            count_if(~in_spot).alias("n_futures_only"),
        )
        .withColumn("count_gap", F.abs(col("n_spot") - col("n_futures")))
    )


def sample_head_and_tail(feeds: Feeds, n: int = 5) -> DataFrame:
    """Return the earliest and latest ``n`` rows per feed and symbol."""
    renamed = {
        name: df.withColumnRenamed(NEAR_MONTH_OHLC.close, "close_px")
        for name, df in feeds.items()
    }
    df = drop_null_timestamps(
        union_with_label("feed", renamed, "seq", *SYMBOL_TS_KEYS, "close_px")
    )
    samples = {
        edge: top_n_per_key(
            df, ["feed", "symbol"], [sort_fn("ts"), sort_fn("seq")], n, "edge_rank"
        )
        for edge, sort_fn in (("head", asc), ("tail", desc))
    }
    return union_with_label("edge", samples).select(
        "feed", "symbol", "edge", "edge_rank", "seq", "ts", "close_px"
    )


def build_daily_market_summary(markets: Markets, flows: DataFrame) -> DataFrame:
    """Build one row per symbol and day with spot bars, deduplicating inputs by latest arrival."""

    def ts_if_not_null(value_col: str) -> Column:
        return when(col(value_col).isNotNull(), col("ts"))

    spot = (
        with_trade_date(
            deduplicate_latest(markets.spot, SYMBOL_TS_KEYS, *PRICE_OHLC, "volume")
        )
        .groupBy(*SYMBOL_DAY_KEYS)
        .agg(
            min_by(PRICE_OHLC.open, ts_if_not_null(PRICE_OHLC.open)).alias(
                PRICE_OHLC.open
            ),
            F.max(PRICE_OHLC.high).alias(PRICE_OHLC.high),
            F.min(PRICE_OHLC.low).alias(PRICE_OHLC.low),
            max_by(PRICE_OHLC.close, ts_if_not_null(PRICE_OHLC.close)).alias(
                PRICE_OHLC.close
            ),
            F.sum("volume").alias("spot_volume"),
        )
    )
    futures = (
        with_trade_date(
            deduplicate_latest(markets.futures, SYMBOL_TS_KEYS, "near_month_volume")
        )
        .groupBy(*SYMBOL_DAY_KEYS)
        .agg(F.sum("near_month_volume").alias("futures_volume"))
    )
    options = (
        with_trade_date(
            deduplicate_latest(
                markets.options.filter(is_call_or_put()),
                [*CONTRACT_KEYS, "ts"],
                "volume",
            )
        )
        .groupBy(*SYMBOL_DAY_KEYS)
        .agg(
            F.sum(when(is_call(), col("volume"))).alias("call_volume"),
            F.sum(when(is_put(), col("volume"))).alias("put_volume"),
        )
    )
    vix = (
        with_trade_date(deduplicate_latest(markets.vix, ["ts"], "vix_close"))
        .groupBy("trade_date")
        .agg(max_by("vix_close", ts_if_not_null("vix_close")).alias("vix_close"))
    )
    daily_flows = deduplicate_latest(
        flows.withColumnRenamed("flow_date", "trade_date"),
        ["trade_date"],
        "fii_net",
        "dii_net",
    )
    return (
        spot.join(futures, SYMBOL_DAY_KEYS, "left")
        .join(options, SYMBOL_DAY_KEYS, "left")
        .join(vix, "trade_date", "left")
        .join(daily_flows, "trade_date", "left")
        .select(
            *SYMBOL_DAY_KEYS,
            *PRICE_OHLC,
            "spot_volume",
            "futures_volume",
            "call_volume",
            "put_volume",
            "vix_close",
            "fii_net",
            "dii_net",
        )
    )
