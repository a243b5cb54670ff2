"""Storage jobs for unmodified raw rows: a bucketed layout and an idempotency check."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, pmod, xxhash64

from tickwarden.concurrency import run_concurrently
from tickwarden.operators import fingerprint
from tickwarden.operators.frames import with_trade_date, union_all
from tickwarden.operators.quarantine import TIME_RULES, filter_rejected_rows
from tickwarden.sources.schemas import OPTION_QUOTES_SCHEMA, RAW_TABLE_SCHEMAS
from tickwarden.sources.tables import FEED_TABLES, read_table
from tickwarden.storage.scratch import new_scratch_path, stage
from tickwarden.storage.table import TableSpec, Table
from tickwarden.storage.warehouse import Warehouse

NUM_SYMBOL_BUCKETS = 16
BUCKETED_OPTIONS_LAYOUT = TableSpec(
    {**OPTION_QUOTES_SCHEMA, "trade_date": "date", "bucket_no": "int"},
    ("trade_date", "bucket_no"),
    ("symbol", "ts", "strike", "side", "seq"),
    ranged=True,
)


def symbol_bucket(symbol: Column) -> Column:
    """Return a symbol's hash bucket. Filter ``bucket_no`` on it to read one partition per day."""
    return pmod(xxhash64(symbol), lit(NUM_SYMBOL_BUCKETS)).cast("int")


def bucketed_options(warehouse: Warehouse) -> Table:
    """Return the bucketed option table under the warehouse root."""
    return Table(
        warehouse.spark, f"{warehouse.root}/bucketed_options", BUCKETED_OPTIONS_LAYOUT
    )


def store_bucketed(warehouse: Warehouse, quotes: DataFrame) -> DataFrame:
    """Overwrite the bucketed table and read it back. Quotes with a null timestamp are quarantined."""
    bucketed_df = with_trade_date(quotes).withColumn(
        "bucket_no", symbol_bucket(col("symbol"))
    )
    stored_df, _ = run_concurrently(
        warehouse.spark,
        lambda: bucketed_options(warehouse).overwrite(bucketed_df),
        lambda: warehouse["quarantine_options"].overwrite(
            filter_rejected_rows(quotes, TIME_RULES)
        ),
    )
    return stored_df


def bucket_option_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the option history partitioned by date and symbol bucket, and summarize its contents.

    A cross-section reads 16 partitions rather than one per symbol, and a single-symbol query
    prunes 15 of the 16 buckets.
    """
    quotes = read_table(spark, data_dir, "option_quotes")
    stored_df = store_bucketed(Warehouse.at(spark, out_dir), quotes)
    return stored_df.groupBy("trade_date", "symbol", "bucket_no").agg(
        count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def table_fingerprint(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each feed twice and compare daily fingerprints to check that the write is idempotent."""
    out_dir = out_dir or new_scratch_path(spark, "raw-store")

    def check_idempotency(feed: str, table_name: str) -> DataFrame:
        layout = TableSpec(
            {**RAW_TABLE_SCHEMAS[table_name], "trade_date": "date"},
            ("trade_date",),
            compact=False,
        )
        table = Table(spark, f"{out_dir}/raw_{feed}", layout)
        df = with_trade_date(read_table(spark, data_dir, table_name))
        initial_fingerprints = stage(
            fingerprint.compute_table_fingerprint(table.overwrite(df), ["trade_date"])
        )
        rerun_fingerprints = fingerprint.compute_table_fingerprint(
            table.overwrite(df), ["trade_date"]
        )
        comparison_df = rerun_fingerprints.join(
            initial_fingerprints.withColumn("matched", lit(True)),
            rerun_fingerprints.columns,
            "left",
        )
        return comparison_df.select(
            lit(feed).alias("feed"),
            *rerun_fingerprints.columns,
            isnotnull("matched").alias("rerun_equal"),
        )

    steps = [
        partial(check_idempotency, feed, table_name)
        for feed, table_name in FEED_TABLES.items()
    ]
    return union_all(run_concurrently(spark, *steps))
