"""Streaming cross-market check that joins four feeds on event time with no limit on lateness."""

from pyspark.sql import DataFrame, SparkSession

from tickwarden.concurrency import run_concurrently
from tickwarden.functions.prices import NEAR_MONTH_OHLC
from tickwarden.operators.chain import filter_pairable_quotes
from tickwarden.operators.frames import (
    SYMBOL_TS_KEYS,
    with_trade_date,
    union_with_label,
)
from tickwarden.operators.parity import find_outlier_minutes
from tickwarden.sources.tables import Markets
from tickwarden.storage.scratch import stage
from tickwarden.storage.table import TableSpec
from tickwarden.streaming.job import StreamJob, build_pruning_filters
from tickwarden.streaming.replay import replay

# The columns the check needs from the four feeds. Columns absent from a row's feed are null.
EVIDENCE = TableSpec(
    {
        "feed": "string",
        "seq": "bigint",
        "symbol": "string",
        "ts": "timestamp_ntz",
        "close_px": "double",
        "near_month_expiry": "date",
        NEAR_MONTH_OHLC.close: "double",
        "expiry": "date",
        "strike": "bigint",
        "side": "string",
        "vix_close": "double",
        "trade_date": "date",
    },
    ("trade_date", "feed"),
    compact=False,
)
PARITY_ALERTS = TableSpec(
    {
        "market": "string",
        "symbol": "string",
        "ts": "timestamp_ntz",
        "trade_date": "date",
    },
    ("trade_date",),
)


class LiveTriangulation(StreamJob):
    """Emits one alert per minute in which only spot or only futures disagrees with other markets.

    Takes the spot, futures, option and volatility streams, in that order. Each micro-batch is
    appended to the evidence log, and the affected timestamps are rechecked. New data can only add
    alerts, so none is ever retracted.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(spark, root)
        self.evidence = self.log("evidence", EVIDENCE)
        self.alerts = self.log("alerts", PARITY_ALERTS)

    def combine(self, *streams: DataFrame) -> DataFrame:
        markets = Markets(*streams)
        feeds = markets._replace(
            options=filter_pairable_quotes(markets.options)
        )._asdict()
        return EVIDENCE.cast(with_trade_date(union_with_label("feed", feeds)))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_timestamps, _ = run_concurrently(
            self.spark,
            lambda: stage(batch_df.select("trade_date", "ts").distinct()),
            lambda: self.evidence.append(batch_df, batch_id),
        )
        date_partitions, in_time_range = build_pruning_filters(batch_timestamps, "ts")
        candidates = self.evidence.read_before(batch_id + 1, date_partitions).filter(
            in_time_range
        )
        affected = candidates.join(batch_timestamps, "ts", "left_semi")
        outliers = find_outlier_minutes(
            Markets(*[affected.filter(affected.feed == f) for f in Markets._fields])
        )
        existing_alerts = self.alerts.read_before(batch_id, date_partitions).filter(
            in_time_range
        )
        self.alerts.append(
            with_trade_date(
                outliers.join(existing_alerts, ["market", *SYMBOL_TS_KEYS], "left_anti")
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("trade_date")


def stream_triangulation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the four feeds and return the minutes in which spot or futures is the outlier."""
    feeds = ("spot_bars", "futures_bars", "option_quotes", "vol_index")
    return replay(LiveTriangulation(spark, out_dir), data_dir, *feeds)
