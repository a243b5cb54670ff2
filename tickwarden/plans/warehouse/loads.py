"""Single-table load jobs that run without rebuilding the rest of the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tickwarden.concurrency import run_concurrently
from tickwarden.operators.frames import union_with_label
from tickwarden.operators.triangulation import validate_triangulation
from tickwarden.operators.validation import validate_futures, validate_spot
from tickwarden.plans.warehouse import steps
from tickwarden.sources.tables import Markets, read_markets, read_table, read_tables
from tickwarden.storage.scratch import temporary_stages
from tickwarden.storage.warehouse import Warehouse


def load_spot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate, repair and cross-check spot bars, write them by date, and return the table."""
    return _load_bars(
        Warehouse.at(spark, out_dir), read_markets(spark, data_dir), "spot"
    )


def load_futures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate, repair and cross-check futures, write one row per leg, and return the table."""
    return _load_bars(
        Warehouse.at(spark, out_dir), read_markets(spark, data_dir), "futures"
    )


def _load_bars(warehouse: Warehouse, markets: Markets, market: str) -> DataFrame:
    def validate_and_store() -> DataFrame:
        validated_df = validate_triangulation(markets, wanted=[market])[market]
        return steps.store_bars(warehouse, market, validated_df)

    def quarantine_rejected_rows() -> None:
        steps.store_quarantine(warehouse, market, getattr(markets, market))

    with temporary_stages(warehouse.spark):
        stored_df, _ = run_concurrently(
            warehouse.spark, validate_and_store, quarantine_rejected_rows
        )
    return stored_df


def load_options(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and number option quotes, write them by date and expiry, and return the table."""
    quotes = read_table(spark, data_dir, "option_quotes")
    warehouse = Warehouse.at(spark, out_dir)
    with temporary_stages(spark):
        stored_df, _ = run_concurrently(
            spark,
            lambda: steps.store_options(warehouse, quotes),
            lambda: steps.store_quarantine(warehouse, "options", quotes),
        )
    return stored_df


def load_aux_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the volatility index and investor flow tables, and return their union."""
    vix, flows = read_tables(spark, data_dir, "vol_index", "investor_flows")
    return union_with_label(
        "table_name", steps.store_aux(Warehouse.at(spark, out_dir), vix, flows)
    )


def replaced_values_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record the original price and the reason for every repair, so no raw value is lost."""
    spot, futures = read_tables(spark, data_dir, "spot_bars", "futures_bars")
    validated_dfs = run_concurrently(
        spark, lambda: validate_spot(spot), lambda: validate_futures(futures)
    )
    return union_with_label(
        "source_table", steps.store_audit(Warehouse.at(spark, out_dir), *validated_dfs)
    )
