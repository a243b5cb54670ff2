"""Write steps shared by the single-table loads and the full build."""

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from tickwarden.concurrency import map_concurrently, run_concurrently
from tickwarden.functions.anomaly import clear_anomalies
from tickwarden.operators import reporting
from tickwarden.operators.crowding import Census
from tickwarden.operators.frames import with_trade_date, filter_flagged
from tickwarden.operators.legs import unpivot_futures
from tickwarden.operators.quarantine import (
    RULES_BY_TABLE,
    FLOW_RULES,
    filter_valid_rows,
    filter_rejected_rows,
)
from tickwarden.operators.repairs import replaced_values
from tickwarden.operators.snapshots import validate_and_number
from tickwarden.operators.triangulation import FINDING_BITS_BY_MARKET
from tickwarden.sources.tables import FEED_TABLES
from tickwarden.storage.warehouse import Warehouse, register_view

_RUN_METRICS = ("n_rows", "n_flagged", "n_faults", "n_repaired")


def store_quarantine(warehouse: Warehouse, name: str, raw_df: DataFrame) -> None:
    """Quarantine the raw rows that fail the validation rules of main table ``name``."""
    warehouse[f"quarantine_{name}"].overwrite(
        filter_rejected_rows(raw_df, RULES_BY_TABLE[name])
    )


def store_bars(warehouse: Warehouse, market: str, stamped: DataFrame) -> DataFrame:
    """Write validated ``spot`` or ``futures`` bars, unpivoting futures to one row per leg.

    Overwrites the main and anomaly tables, registers the view, and returns the stored rows.
    """
    bars = unpivot_futures(stamped) if market == "futures" else stamped
    stored_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse[market].overwrite(bars),
        lambda: warehouse[f"anomaly_{market}"].overwrite(filter_flagged(bars)),
    )
    return register_view(market, stored_df)


def store_options(
    warehouse: Warehouse, quotes: DataFrame, census: Census | None = None
) -> DataFrame:
    """Validate, number and write raw option quotes. This does not depend on any other feed."""
    numbered_df = validate_and_number(quotes, census).withColumn(
        "expiry_str", col("expiry")
    )
    stored_df = warehouse["options"].overwrite(numbered_df)
    warehouse["anomaly_options"].overwrite(filter_flagged(stored_df))
    return register_view("options", stored_df)


def store_aux(
    warehouse: Warehouse, vix: DataFrame, flows: DataFrame
) -> dict[str, DataFrame]:
    """Write the volatility index and investor flows, with their quarantine tables and views."""
    daily_flows = filter_valid_rows(flows, FLOW_RULES).withColumnRenamed(
        "flow_date", "trade_date"
    )
    stored_vix, stored_flows, *_ = run_concurrently(
        warehouse.spark,
        lambda: register_view("vix", warehouse["vix"].overwrite(with_trade_date(vix))),
        lambda: register_view("fii_dii", warehouse["fii_dii"].overwrite(daily_flows)),
        lambda: store_quarantine(warehouse, "vix", vix),
        lambda: store_quarantine(warehouse, "fii_dii", flows),
    )
    return {"vix": stored_vix, "fii_dii": stored_flows}


def build_audit_rows(spot: DataFrame, futures: DataFrame) -> dict[str, DataFrame]:
    """Return the original values of repaired prices in validated bars, keyed by market.

    Repairs run before the cross-market checks, so audit anomaly codes exclude cross-market bits.
    """
    single_market_code = clear_anomalies(
        FINDING_BITS_BY_MARKET["spot"] | FINDING_BITS_BY_MARKET["futures"]
    )
    spot, futures = (
        replaced_values(bars.withColumn("anomaly_code", single_market_code))
        for bars in (spot, futures)
    )
    spot = spot.withColumns({"leg": lit("spot"), "expiry": lit(None)})
    return {"spot": spot, "futures": unpivot_futures(futures, label="leg")}


def store_audit(
    warehouse: Warehouse, spot: DataFrame, futures: DataFrame
) -> dict[str, DataFrame]:
    """Write the ``build_audit_rows`` output for validated bars and return the stored rows."""

    def write_audit_table(market: str, audit_df: DataFrame) -> DataFrame:
        return warehouse[f"deleted_{market}"].overwrite(audit_df)

    return map_concurrently(
        warehouse.spark, write_audit_table, build_audit_rows(spot, futures)
    )


def collect_run_totals(counts_df: DataFrame) -> list[tuple]:
    """Collect per-market totals from ``anomaly_counts`` output, with zeros for empty markets."""
    total_rows = counts_df.groupBy("source_table").sum(*_RUN_METRICS).collect()
    totals_by_market = {market: totals for market, *totals in total_rows}
    return [
        (market, *totals_by_market.get(market, [0] * len(_RUN_METRICS)))
        for market in FEED_TABLES
    ]


def store_report(warehouse: Warehouse, codes_df: DataFrame) -> list[tuple]:
    """Write the anomaly report for ``union_market_codes`` output and return the run totals."""
    _, totals = run_concurrently(
        warehouse.spark,
        lambda: warehouse["anomaly_report"].overwrite(
            reporting.anomaly_report(codes_df)
        ),
        lambda: collect_run_totals(reporting.anomaly_counts(codes_df)),
    )
    return totals


def record_run(
    warehouse: Warehouse, job: str, start_time: float, totals: Sequence[tuple]
) -> None:
    """Append the output of ``collect_run_totals`` to the run history under a new ``run_id``.

    ``n_faults`` is a market's row count in the anomaly report. ``start_time`` is the value of
    ``time.monotonic`` when the job started.
    """
    columns = ", ".join(("source_table", *_RUN_METRICS))
    totals_df = warehouse.spark.sql(
        f"VALUES {', '.join(map(str, totals))} AS totals({columns})"
    )
    run_metadata = {
        "run_id": lit(uuid.uuid4().hex),
        "job": lit(job),
        "finished_at": current_timestamp(),
        "elapsed_seconds": lit(time.monotonic() - start_time),
    }
    warehouse["runs"].overwrite_folders(totals_df.withColumns(run_metadata))
