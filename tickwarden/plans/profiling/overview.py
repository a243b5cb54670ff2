"""Summary profiles across all raw feeds, and a job that runs every check."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit

from tickwarden.concurrency import run_concurrently
from tickwarden.operators import feed_profile
from tickwarden.operators.frames import union_all
from tickwarden.plans.crossmarket import levels, moves
from tickwarden.plans.profiling import bars, gaps, options
from tickwarden.sources.tables import read_feeds, read_markets, read_table
from tickwarden.storage.scratch import new_scratch_path

CHECKS = (
    gaps.missing_candles_spot,
    gaps.missing_candles_futures,
    bars.bad_prices,
    bars.return_spikes,
    bars.abnormal_spreads,
    bars.stale_windows,
    options.snapshot_off_grid,
    options.chain_completeness,
    levels.basis_stability,
    levels.intrinsic_violations,
    moves.classify_spikes,
)
EXPORTS = (levels.export_isolated_bars, levels.export_isolated_options)


def raw_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source file arrived in timestamp order and without duplicates."""
    return feed_profile.check_raw_alignment(read_feeds(spark, data_dir))


def days_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days each feed covers per symbol, and the days present only in other feeds."""
    return feed_profile.count_days_covered(read_feeds(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest and five latest rows per symbol and feed."""
    return feed_profile.sample_head_and_tail(read_feeds(spark, data_dir))


def daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spot range, derivative volumes, closing volatility and investor flows per symbol-day."""
    investor_flows = read_table(spark, data_dir, "investor_flows")
    return feed_profile.build_daily_market_summary(
        read_markets(spark, data_dir), investor_flows
    )


def profile_raw_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run every check and count its findings per symbol. Isolated anomalies are exported as CSV."""
    out_dir = out_dir or new_scratch_path(spark, "exports")
    checks: dict[str, Callable[[], DataFrame]] = {
        **{check.__name__: partial(check, spark, data_dir) for check in CHECKS},
        **{
            export.__name__: partial(export, spark, data_dir, out_dir)
            for export in EXPORTS
        },
    }
    findings = [
        df.select("symbol", lit(name).alias("check_name"), lit(1).alias("found"))
        for name, df in zip(
            checks, run_concurrently(spark, *checks.values()), strict=True
        )
    ]
    symbols = union_all(
        df.select("symbol") for df in read_feeds(spark, data_dir).values()
    )
    symbol_check_pairs = symbols.distinct().withColumn(
        "check_name", explode(lit(list(checks)))
    )
    return (
        union_all([*findings, symbol_check_pairs])
        .groupBy("symbol", "check_name")
        .agg(count("found").alias("n_findings"))
    )
