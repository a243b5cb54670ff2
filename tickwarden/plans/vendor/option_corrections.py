"""Upsert late and corrected option files into a table with one quote per contract and timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from tickwarden.concurrency import run_concurrently
from tickwarden.functions.prices import PRICE_OHLC
from tickwarden.operators.frames import with_trade_date, deduplicate_latest, union_all
from tickwarden.operators.quarantine import (
    QUOTE_KEY_RULES,
    filter_valid_rows,
    filter_rejected_rows,
)
from tickwarden.plans.vendor.files import read_latest
from tickwarden.sources.csv_formats import OPTIONS_CSV, parse_lines, rejected_lines
from tickwarden.sources.schemas import OPTION_FIELDS, OPTION_QUOTES_SCHEMA
from tickwarden.sources.tables import read_table
from tickwarden.storage.scratch import stage, temporary_stages
from tickwarden.storage.table import TableSpec, Table
from tickwarden.storage.warehouse import Warehouse, build_quarantine_spec

UPSERT_KEYS = ["symbol", "expiry", "ts", "strike", "side"]
VALUES = [*PRICE_OHLC, "volume", "oi", "iv"]

CHAIN_LAYOUT = TableSpec(
    {
        "symbol": "string",
        "expiry": "date",
        **OPTION_FIELDS,
        "outcome": "string",
        "trade_date": "date",
    },
    ("trade_date", "expiry"),
    ("symbol", "ts", "strike", "side"),
)
# Historical rows are identified by seq, correction rows by line number.
NULL_KEY_QUARANTINE_LAYOUT = build_quarantine_spec(
    {**OPTION_QUOTES_SCHEMA, "line_no": "bigint"}
)


def upsert_option_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest quote per key, upsert the vendor's option files, and return the result."""
    warehouse = Warehouse.at(spark, out_dir)
    chain_table = Table(spark, f"{warehouse.root}/chain", CHAIN_LAYOUT)
    null_key_quarantine = Table(
        spark, f"{warehouse.root}/quarantine/keyless_quotes", NULL_KEY_QUARANTINE_LAYOUT
    )
    history = read_table(spark, data_dir, "option_quotes")
    with temporary_stages(spark):
        parsed, _ = run_concurrently(
            spark,
            lambda: stage(
                parse_lines(read_latest(spark, data_dir, OPTIONS_CSV), OPTIONS_CSV)
            ),
            lambda: store_history(chain_table, history),
        )
        corrections = parsed.filter("accepted")
        quotes = union_all(
            [history, corrections.withColumnRenamed("file_path", "source_file")]
        )
        run_concurrently(
            spark,
            lambda: merge_corrections(chain_table, corrections),
            lambda: warehouse["quarantine_lines"].overwrite(rejected_lines(parsed)),
            lambda: null_key_quarantine.overwrite(
                filter_rejected_rows(quotes, QUOTE_KEY_RULES)
            ),
        )
    return chain_table.read().drop("trade_date")


def store_history(chain_table: Table, quotes: DataFrame) -> None:
    """Overwrite the chain table with the most recently received raw quote for each key."""
    latest = deduplicate_latest(
        filter_valid_rows(quotes, QUOTE_KEY_RULES), UPSERT_KEYS, *VALUES
    )
    chain_table.overwrite(with_trade_date(latest).withColumn("outcome", lit("kept")))


def merge_corrections(chain_table: Table, corrections: DataFrame) -> None:
    """Upsert accepted lines from option files, rewriting only the affected partitions.

    The latest line for a key overwrites all its values, even with nulls. ``outcome`` marks each row
    as ``kept``, ``inserted``, ``updated``, or ``unchanged`` (the correction had identical values).
    """
    chain_table.recover()
    corrections = filter_valid_rows(corrections, QUOTE_KEY_RULES)
    partitions = CHAIN_LAYOUT.folders_of(with_trade_date(corrections))
    latest_values = max_by(
        struct(*VALUES), struct("delivered_at", "file_path", "line_no")
    )
    old, new = col("old"), col("new")
    outcome = (
        when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged = (
        chain_table.read_folders(partitions)
        .select(*UPSERT_KEYS, struct(*VALUES).alias("old"))
        .join(
            corrections.groupBy(*UPSERT_KEYS).agg(latest_values.alias("new")),
            UPSERT_KEYS,
            "full",
        )
        .select(
            *UPSERT_KEYS, coalesce(new, old).alias("quote"), outcome.alias("outcome")
        )
    )
    chain_table.revise(with_trade_date(merged.select("*", "quote.*")), partitions)
