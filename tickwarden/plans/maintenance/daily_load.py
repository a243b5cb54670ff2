"""Incremental daily futures load that can be interrupted at any point and resumed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tickwarden.concurrency import run_concurrently
from tickwarden.functions.prices import PRICE_OHLC
from tickwarden.operators.frames import with_trade_date
from tickwarden.operators.legs import unpivot_futures
from tickwarden.plans.warehouse.steps import store_quarantine
from tickwarden.sources.schemas import FUTURES_BARS_SCHEMA
from tickwarden.sources.tables import read_table
from tickwarden.storage.scratch import new_scratch_path
from tickwarden.storage.table import TableSpec, Table
from tickwarden.storage.warehouse import Warehouse

BACKLOG_LAYOUT = TableSpec(
    {**FUTURES_BARS_SCHEMA, "trade_date": "date"}, ("trade_date",), compact=False
)
DAILY_FUTURES_LAYOUT = TableSpec(
    {
        "seq": "bigint",
        "symbol": "string",
        "ts": "timestamp_ntz",
        "expiry": "date",
        **dict.fromkeys(PRICE_OHLC, "double"),
        "volume": "bigint",
        "loaded_in_run": "int",
        "contract_type": "string",
        "trade_date": "date",
    },
    ("contract_type", "trade_date"),
    ("symbol", "ts", "seq"),
)
PROGRESS_LAYOUT = TableSpec(
    {"finished_in_run": "int", "trade_date": "date"}, ("trade_date",), compact=False
)


class DailyLoad:
    """A single run of the daily load. All state from earlier runs is persisted under ``root``.

    A day counts as loaded only once it is committed to the progress table. Writing a day
    overwrites its partitions, so a day that was written but not committed is safely rewritten.
    """

    def __init__(self, spark: SparkSession, root: str, run: int) -> None:
        self.spark, self.root, self.run = spark, root, run
        self.backlog = Table(spark, f"{root}/backlog", BACKLOG_LAYOUT)
        self.store = Table(spark, f"{root}/daily_futures", DAILY_FUTURES_LAYOUT)
        self.progress = Table(spark, f"{root}/progress", PROGRESS_LAYOUT)

    def receive(self, bars: DataFrame) -> None:
        """Partition the raw bars by date in one pass, so each daily load reads only its partition."""
        run_concurrently(
            self.spark,
            lambda: self.backlog.overwrite(with_trade_date(bars)),
            lambda: store_quarantine(Warehouse(self.spark, self.root), "futures", bars),
        )

    def pending_days(self) -> list[date]:
        """Return the backlog dates missing from the progress table, oldest first."""
        backlog_dates = self.backlog.read().select("trade_date").distinct()
        pending_dates = backlog_dates.join(
            self.progress.read(), "trade_date", "left_anti"
        )
        return sorted(day for (day,) in pending_dates.collect())

    def write_day(self, day: date) -> None:
        """Overwrite the day's partitions for both futures legs."""
        legs = unpivot_futures(self.backlog.read_folders([f"trade_date={day}"]))
        self.store.overwrite_folders(legs.withColumn("loaded_in_run", lit(self.run)))

    def load(self, days: list[date]) -> None:
        """Write each day, then commit it to the progress table."""
        for day in days:
            self.write_day(day)
            self.progress.overwrite_folders(
                self.spark.sql(
                    "SELECT ? AS finished_in_run, ? AS trade_date", [self.run, day]
                )
            )


def resume_daily_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a worst-case interruption of the futures load, resume it, and summarize the table.

    The first run completes half of the days and stops with the next one written but not committed.
    """
    root = out_dir or new_scratch_path(spark, "daily-load")
    first_run = DailyLoad(spark, root, run=1)
    first_run.receive(read_table(spark, data_dir, "futures_bars"))
    days = first_run.pending_days()
    first_run.load(days[: len(days) // 2])
    if days:
        first_run.write_day(days[len(days) // 2])

    second_run = DailyLoad(spark, root, run=2)
    second_run.load(second_run.pending_days())
    return (
        second_run.store.read()
        .groupBy("contract_type", "trade_date", "symbol")
        .agg(
            count("*").alias("n_rows"),
            F.sum("volume").alias("total_volume"),
            F.max("close_px").alias("max_close"),
            F.max("loaded_in_run").alias("loaded_in_run"),
        )
    )
