"""Data quality reports for the spot, futures and options markets."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tickwarden.concurrency import run_concurrently
from tickwarden.operators import labels, reporting
from tickwarden.operators.frames import union_with_label
from tickwarden.operators.quarantine import RULES_BY_TABLE, filter_rejected_rows
from tickwarden.operators.triangulation import validate_triangulation
from tickwarden.operators.validation import validate_options
from tickwarden.plans.warehouse.steps import record_run, collect_run_totals
from tickwarden.sources.tables import read_feeds, read_markets, read_table
from tickwarden.storage.scratch import stage, temporary_stages, get_scratch_path
from tickwarden.storage.warehouse import Warehouse


def _compute_final_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    markets = read_markets(spark, data_dir)
    bars, options = run_concurrently(
        spark,
        lambda: validate_triangulation(markets),
        lambda: validate_options(markets.options),
    )
    return reporting.union_market_codes(**bars, options=options)


def anomaly_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return a report describing each anomaly in every flagged row."""
    with temporary_stages(spark):
        report = reporting.anomaly_report(_compute_final_codes(spark, data_dir))
        return Warehouse.at(spark, out_dir)["anomaly_report"].overwrite(report)


def anomaly_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return quality metrics per market and symbol, and append their totals to the run history.

    Runs without an ``out_dir`` share one history under ``spark.checkpoint.dir``.
    """
    start_time = time.monotonic()
    counts = stage(reporting.anomaly_counts(_compute_final_codes(spark, data_dir)))
    history_warehouse = Warehouse(spark, out_dir or get_scratch_path(spark, "history"))
    record_run(
        history_warehouse, "anomaly_counts", start_time, collect_run_totals(counts)
    )
    return counts


def decode_anomaly_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and count each observed anomaly code to show which anomalies occur together."""
    return reporting.summarize_code_combinations(_compute_final_codes(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a build would quarantine by source file and reason, for the vendor."""
    feeds = read_feeds(spark, data_dir)
    rejected_by_feed = {
        name: filter_rejected_rows(df, RULES_BY_TABLE[name])
        for name, df in feeds.items()
    }
    return (
        union_with_label("source_table", rejected_by_feed)
        .groupBy("source_table", "symbol", "source_file", "reason")
        .agg(count("*").alias("n_rows"), F.min("seq").alias("first_seq"))
    )


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each spot rule's precision and recall against analyst labels, to tune thresholds."""
    spot = validate_triangulation(read_markets(spark, data_dir), wanted=["spot"])[
        "spot"
    ]
    return labels.rule_accuracy(spot, read_table(spark, data_dir, "tick_reviews"))
