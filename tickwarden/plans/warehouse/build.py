"""Full rebuild of all warehouse tables from the raw feeds in a single run."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tickwarden.concurrency import run_concurrently
from tickwarden.operators.frames import union_all
from tickwarden.operators.legs import select_futures_leg
from tickwarden.operators.reporting import union_market_codes
from tickwarden.operators.triangulation import collect_key_stats, validate_triangulation
from tickwarden.plans.warehouse import steps
from tickwarden.session import get_shuffle_partitions
from tickwarden.sources.tables import FEED_TABLES, Markets, read_markets, read_table
from tickwarden.storage.scratch import temporary_stages
from tickwarden.storage.warehouse import MAIN_TABLES, Warehouse

log = logging.getLogger(__name__)

SUMMARIZED_TABLES = (
    *MAIN_TABLES,
    "anomaly_spot",
    "anomaly_futures",
    "anomaly_options",
    "deleted_spot",
    "deleted_futures",
    "anomaly_report",
)


def rebuild_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the entire warehouse from the raw tables and summarize its contents.

    Every table is fully overwritten, so the job is idempotent and safe to restart if interrupted.
    """
    warehouse = Warehouse.at(spark, out_dir)
    rebuild(warehouse, data_dir)
    return summarize(warehouse)


def rebuild(warehouse: Warehouse, data_dir: str) -> None:
    """Rebuild from raw tables, clearing any earlier ingestion's stale manifest and rejected lines."""
    start_time = time.monotonic()
    with reporting_failure(warehouse):
        markets = read_markets(warehouse.spark, data_dir)
        flows = read_table(warehouse.spark, data_dir, "investor_flows")
        with warehouse.building():
            warehouse.clear("manifest", "quarantine_lines")
            build_tables(warehouse, markets, flows, "rebuild_warehouse", start_time)


@contextmanager
def reporting_failure(warehouse: Warehouse) -> Iterator[None]:
    """Log whether a build succeeded or failed, re-raising any exception."""
    try:
        yield
    except Exception:
        log.exception("Building the warehouse at %s failed", warehouse.root)
        raise
    log.info("The warehouse at %s is ready", warehouse.root)


def build_tables(
    warehouse: Warehouse,
    markets: Markets,
    flows: DataFrame,
    job_name: str,
    start_time: float,
) -> None:
    """Write the main, anomaly, audit, report and quarantine tables, and record the run.

    ``start_time`` is the value of ``time.monotonic()`` when the job started.
    """
    spark = warehouse.spark
    warehouse.clear(*[f"received_{name}" for name in Markets._fields])

    def store_quarantine_and_aux() -> None:
        for market, df in markets.feeds().items():
            steps.store_quarantine(warehouse, market, df)
        steps.store_aux(warehouse, markets.vix, flows)

    with temporary_stages(spark):
        key_stats = collect_key_stats(**markets.feeds())
        validated_bars, options, _ = run_concurrently(
            spark,
            partial(validate_triangulation, markets, census=key_stats),
            partial(
                steps.store_options, warehouse, markets.options, key_stats["options"]
            ),
            store_quarantine_and_aux,
        )
        *_, totals = run_concurrently(
            spark,
            *[
                partial(steps.store_bars, warehouse, *market)
                for market in validated_bars.items()
            ],
            partial(steps.store_audit, warehouse, **validated_bars),
            lambda: steps.store_report(
                warehouse, union_market_codes(**validated_bars, options=options)
            ),
        )
    steps.record_run(warehouse, job_name, start_time, totals)


def write_report(warehouse: Warehouse, job_name: str, start_time: float) -> None:
    """Write the anomaly report from the stored market tables, and record the run."""
    spot, futures, options = (warehouse[market].read() for market in FEED_TABLES)
    codes = union_market_codes(spot, select_futures_leg(futures, "near"), options)
    steps.record_run(
        warehouse, job_name, start_time, steps.store_report(warehouse, codes)
    )


def summarize(warehouse: Warehouse, *extra_aggs: Column) -> DataFrame:
    """Return the row count, sum of anomaly codes and any ``extra_aggs`` per table and date."""

    def read_codes(name: str) -> DataFrame:
        table = warehouse[name]
        date_expr = (
            "trade_date"
            if "trade_date" in table.layout.schema
            else "date(ts) AS trade_date"
        )
        code_expr = (
            "anomaly_code"
            if "anomaly_code" in table.layout.schema
            else "0 AS anomaly_code"
        )
        return table.read().selectExpr(
            f"'{name}' AS table_name", date_expr, code_expr, "seq"
        )

    tables = run_concurrently(
        warehouse.spark, *[partial(read_codes, name) for name in SUMMARIZED_TABLES]
    )
    return (
        union_all(tables)
        .coalesce(get_shuffle_partitions(warehouse.spark))
        .groupBy("table_name", "trade_date")
        .agg(
            count("*").alias("n_rows"),
            F.sum("anomaly_code").alias("code_sum"),
            *extra_aggs,
        )
    )
