"""Jobs that validate the raw feeds without loading them into the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tickwarden.concurrency import run_concurrently
from tickwarden.operators import triangulation, validation
from tickwarden.operators.chain import compute_synthetic_delta
from tickwarden.operators.frames import union_with_label
from tickwarden.plans.warehouse.steps import store_quarantine
from tickwarden.sources.schemas import FUTURES_FIELDS, OPTION_FIELDS, SPOT_FIELDS
from tickwarden.sources.tables import read_feeds, read_markets, read_table
from tickwarden.storage.scratch import stage_result
from tickwarden.storage.warehouse import Warehouse


def validate_spot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return repaired spot bars with anomaly codes, quarantining bars with a null timestamp."""
    bars = read_table(spark, data_dir, "spot_bars")
    validated, _ = run_concurrently(
        spark,
        lambda: validation.validate_spot(bars),
        lambda: store_quarantine(Warehouse.at(spark, out_dir), "spot", bars),
    )
    return validated.select("seq", "symbol", *SPOT_FIELDS, "anomaly_code")


def validate_futures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return futures bars with anomaly codes and both legs repaired, as in ``validate_spot``."""
    bars = read_table(spark, data_dir, "futures_bars")
    validated, _ = run_concurrently(
        spark,
        lambda: validation.validate_futures(bars),
        lambda: store_quarantine(Warehouse.at(spark, out_dir), "futures", bars),
    )
    return validated.select("seq", "symbol", *FUTURES_FIELDS, "anomaly_code")


def validate_options(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return non-quarantined option quotes with anomaly codes, including the opt-in pair check."""
    quotes = read_table(spark, data_dir, "option_quotes")
    validated, _ = run_concurrently(
        spark,
        lambda: validation.validate_options(quotes, check_contracts=True),
        lambda: store_quarantine(Warehouse.at(spark, out_dir), "options", quotes),
    )
    return validated.select("seq", "symbol", "expiry", *OPTION_FIELDS, "anomaly_code")


def triangulate_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes where, after repair, only spot or only futures fails the parity check."""
    markets = read_markets(spark, data_dir)
    key_stats = triangulation.collect_key_stats(
        spot=markets.spot, futures=markets.futures
    )

    def find_anomalies() -> DataFrame:
        spot, futures = triangulation.repair_bars(
            markets.spot, markets.futures, key_stats, whole=()
        )
        return triangulation.find_parity_anomalies(
            markets._replace(spot=spot, futures=futures)
        )

    return stage_result(spark, find_anomalies)


def triangulate_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes where, after repair, spot jumps but neither futures nor options do."""
    feeds = read_feeds(spark, data_dir)
    key_stats = triangulation.collect_key_stats(**feeds)

    def find_anomalies() -> DataFrame:
        (spot, futures), synthetic_delta = run_concurrently(
            spark,
            lambda: triangulation.repair_bars(
                feeds["spot"], feeds["futures"], key_stats, whole=()
            ),
            lambda: compute_synthetic_delta(feeds["options"], key_stats["options"]),
        )
        return triangulation.find_delta_anomalies(
            spot, futures, synthetic_delta, key_stats
        )

    return stage_result(spark, find_anomalies)


def validate_triangulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a build, returning each spot and futures bar's repaired close and final code."""
    bars = triangulation.validate_triangulation(read_markets(spark, data_dir))
    bars["futures"] = bars["futures"].withColumnRenamed("near_month_close", "close_px")
    return union_with_label(
        "source_table", bars, "seq", "symbol", "ts", "close_px", "anomaly_code"
    )
