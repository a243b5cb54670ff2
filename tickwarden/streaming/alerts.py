"""Streaming alerts on individual feeds. Each symbol's rows must arrive in ``seq`` order."""

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lit

from tickwarden.concurrency import run_concurrently
from tickwarden.functions import checks
from tickwarden.functions.clock import seconds_between
from tickwarden.functions.prices import NEAR_MONTH_OHLC
from tickwarden.operators.frames import (
    SYMBOL_DAY_KEYS,
    with_trade_date,
    union_with_label,
    drop_null_timestamps,
    top_n_per_key,
    union_all,
)
from tickwarden.operators.ordering import ARRIVAL_ORDER
from tickwarden.operators.series import Series
from tickwarden.operators.validation import DEFAULT_BAR_LIMITS
from tickwarden.storage.table import TableSpec
from tickwarden.streaming.job import StreamJob
from tickwarden.streaming.replay import replay

_BASE_FIELDS = {"seq": "bigint", "symbol": "string", "ts": "timestamp_ntz"}

HIGH_WATERMARKS = TableSpec({"feed": "string", **_BASE_FIELDS})
LATE_BARS = TableSpec(
    {**HIGH_WATERMARKS.schema, "newest_ts": "timestamp_ntz", "seconds_late": "double"}
)
DAY_TAILS = TableSpec(
    {
        **_BASE_FIELDS,
        NEAR_MONTH_OHLC.close: "double",
        "near_month_volume": "bigint",
        "trade_date": "date",
    },
    ("trade_date",),
)
STALE_ALERTS = TableSpec(
    {**_BASE_FIELDS, "since_ts": "timestamp_ntz", NEAR_MONTH_OHLC.close: "double"}
)


class LateBarDetector(StreamJob):
    """Detects out-of-order spot and futures bars and reports how late each one is.

    Earlier batches are summarized by one high-watermark row per feed and symbol.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(spark, root)
        self.newest = self.log("newest_times", HIGH_WATERMARKS)
        self.alerts = self.log("alerts", LATE_BARS)

    def combine(self, *streams: DataFrame) -> DataFrame:
        spot_df, futures_df = (
            drop_null_timestamps(stream).select(*_BASE_FIELDS) for stream in streams
        )
        return union_with_label("feed", {"spot": spot_df, "futures": futures_df})

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = ["feed", "symbol"]
        bars_df = union_all([self.newest.read_batch(batch_id - 1), batch_df])
        late_df = (
            Series.plan(bars_df, keys, ARRIVAL_ORDER)
            .with_max_before(bars_df, "newest_ts", col("ts"))
            .filter("ts < newest_ts")
            .withColumn("seconds_late", seconds_between(col("ts"), col("newest_ts")))
        )
        watermarks_df = bars_df.groupBy(*keys).agg(
            F.max("seq").alias("seq"), F.max("ts").alias("ts")
        )
        run_concurrently(
            self.spark,
            lambda: self.alerts.append(late_df, batch_id),
            lambda: self.newest.append(watermarks_df, batch_id),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class StalePriceDetector(StreamJob):
    """Emits one alert when a near-month futures price is unchanged for ``run`` traded bars.

    Only the first bar to reach the threshold triggers an alert, which depends on the last
    ``run + 1`` bars of its day. Each batch saves these trailing bars as state, partitioned by date
    so that they can be looked up for late-arriving rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        run: int = DEFAULT_BAR_LIMITS.stale_run,
    ) -> None:
        super().__init__(spark, root)
        self.run = run
        self.tails = self.log("tails", DAY_TAILS)
        self.alerts = self.log("alerts", STALE_ALERTS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = DAY_TAILS.cast(with_trade_date(batch_df))
        tails_df = top_n_per_key(
            incoming_df, SYMBOL_DAY_KEYS, [desc("seq")], self.run + 1, "age"
        )
        run_concurrently(
            self.spark,
            lambda: self.alerts.append(
                self._new_alerts(incoming_df, batch_id), batch_id
            ),
            lambda: self.tails.append(tails_df, batch_id),
        )

    def _new_alerts(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        def flag_stale_runs(df: DataFrame, day_window: WindowSpec) -> DataFrame:
            was_already_stale = checks.check_stale(day_window, self.run + 1).eqNullSafe(
                True
            )
            return df.withColumns(
                {
                    "raises": checks.check_stale(day_window, self.run)
                    & ~was_already_stale,
                    "since_ts": lag("ts", self.run - 1).over(day_window),
                }
            )

        history_df = self.tails.read_before(batch_id, DAY_TAILS.folders_of(incoming_df))
        bars_df = union_all([history_df, incoming_df.withColumn("is_new", lit(True))])
        series = Series.plan(bars_df, SYMBOL_DAY_KEYS, ARRIVAL_ORDER)
        return series.slide(bars_df, flag_stale_runs, before=self.run + 1).filter(
            "is_new AND raises"
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_late_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the spot and futures feeds and return the bars that arrived out of order."""
    return replay(
        LateBarDetector(spark, out_dir), data_dir, "spot_bars", "futures_bars"
    )


def stream_stale_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the futures feed and return one alert per run of stale near-month prices."""
    return replay(StalePriceDetector(spark, out_dir), data_dir, "futures_bars")
