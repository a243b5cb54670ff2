"""Pre-load audit that finds gaps in vendor files and checks whether historical data covers them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit

from tickwarden.concurrency import run_concurrently
from tickwarden.functions.clock import MARKET_CLOSE_MINUTE, floor_to_minutes, minutes
from tickwarden.operators.coverage import (
    find_missing_candles,
    missing_snapshots,
    get_trading_sessions,
)
from tickwarden.operators.frames import (
    SYMBOL_TS_KEYS,
    SYMBOL_DAY_KEYS,
    with_trade_date,
    union_with_label,
)
from tickwarden.plans.vendor.files import read_latest
from tickwarden.plans.vendor.ingest import read_files
from tickwarden.sources import folder
from tickwarden.sources.csv_formats import FORMATS
from tickwarden.sources.tables import (
    FEED_TABLES,
    read_calendar_csv,
    read_feeds,
    read_table,
)
from tickwarden.storage.formats import write_csv
from tickwarden.storage.scratch import (
    new_scratch_path,
    create_temp_dir,
    temporary_stages,
)
from tickwarden.storage.table import TableSpec, Table
from tickwarden.storage.warehouse import Warehouse

SLOT_MINUTES = 5
GAPS_LAYOUT = TableSpec(
    {
        "feed": "string",
        "symbol": "string",
        "ts": "timestamp_ntz",
        "in_history": "boolean",
        "trade_date": "date",
    },
    ("trade_date",),
    ("feed", *SYMBOL_TS_KEYS),
)
_MARKET_FORMATS = {feed: FORMATS[feed] for feed in FEED_TABLES}


def audit_vendor_gaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count delivery gaps, and those covered by historical data, per feed, symbol and day."""
    with temporary_stages(spark):
        source_dir, calendar_path = run_concurrently(
            spark,
            lambda: folder.land_files(
                read_latest(spark, data_dir, *_MARKET_FORMATS.values())
            ),
            lambda: _write_temp_calendar(
                read_table(spark, data_dir, "trading_calendar")
            ),
        )
        history, out_dir = read_feeds(spark, data_dir), out_dir or new_scratch_path(
            spark, "audit"
        )
        gaps = audit_folder(spark, source_dir, calendar_path, history, out_dir)
    return gaps.groupBy("feed", *SYMBOL_DAY_KEYS).agg(
        count("*").alias("n_gaps"),
        F.min("ts").alias("first_gap_ts"),
        F.max("ts").alias("last_gap_ts"),
        count_if("in_history").alias("n_in_history"),
    )


def audit_folder(
    spark: SparkSession,
    source_dir: str,
    calendar_path: str,
    history: Mapping[str, DataFrame],
    out_dir: str,
) -> DataFrame:
    """Write and return a source folder's missing minutes and snapshot slots, per a calendar CSV.

    A symbol is expected from its first to its last delivered date in each feed. ``in_history`` is
    true if that feed's raw table in ``history`` covers the gap. Rejected lines are quarantined.
    """
    calendar = read_calendar_csv(spark, calendar_path)
    with temporary_stages(spark):
        feeds, rejected = read_files(
            folder.build_inventory(spark, source_dir), _MARKET_FORMATS
        )
        sessions_by_feed = {
            "spot": get_trading_sessions(calendar),
            "futures": get_trading_sessions(
                calendar, before_minute=MARKET_CLOSE_MINUTE
            ),
        }
        gaps = {
            feed: _flag_gaps_in_history(
                find_missing_candles(feeds[feed], sessions),
                history[feed].select(*SYMBOL_TS_KEYS),
            )
            for feed, sessions in sessions_by_feed.items()
        }
        missing_slots = missing_snapshots(
            feeds["options"], get_trading_sessions(calendar, False), SLOT_MINUTES
        )
        quote_minutes = history["options"].select("symbol", floor_to_minutes(col("ts")))
        option_gaps = missing_slots.selectExpr("symbol", "slot_ts AS ts")
        gaps["options"] = _flag_gaps_in_history(
            option_gaps, quote_minutes, SLOT_MINUTES
        )

        table = Table(spark, f"{out_dir}/vendor_gaps", GAPS_LAYOUT)
        stored_gaps, _ = run_concurrently(
            spark,
            lambda: table.overwrite(with_trade_date(union_with_label("feed", gaps))),
            lambda: Warehouse(spark, out_dir)["quarantine_lines"].overwrite(rejected),
        )
    return stored_gaps


def _flag_gaps_in_history(
    gaps: DataFrame, history_keys: DataFrame, n_minutes: int = 1
) -> DataFrame:
    """Flag each gap that has at least one (symbol, minute) match in ``history_keys``."""
    gap_minutes = array(*[col("ts") + minutes(offset) for offset in range(n_minutes)])
    history_minutes = (
        history_keys.toDF("symbol", "minute")
        .distinct()
        .withColumn("is_known", lit(True))
    )
    return (
        gaps.withColumn("minute", explode(gap_minutes))
        .join(history_minutes, ["symbol", "minute"], "left")
        .groupBy(*SYMBOL_TS_KEYS)
        .agg((count("is_known") > 0).alias("in_history"))
    )


def _write_temp_calendar(calendar: DataFrame) -> str:
    """Write the calendar in the vendor's format to a temporary folder, and return its path."""
    path = create_temp_dir(calendar.sparkSession, "calendar")
    trading_day_expr = "IF(is_trading_day, 'True', 'False') AS is_trading_day"
    write_csv(
        calendar.selectExpr(
            "cal_date AS date", trading_day_expr, "session_start", "session_end"
        ),
        path,
    )
    return path
