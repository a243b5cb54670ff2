"""Access API latency metrics computed from the call log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.operators import latency
from tickwarden.sources.tables import read_table
from tickwarden.storage.formats import write_csv
from tickwarden.storage.scratch import new_scratch_path, stage


def latency_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return exact latency statistics per API and write a CSV copy rounded to three decimals."""
    summary = stage(latency.latency_summary(read_table(spark, data_dir, "call_log")))
    rounded_cols = {
        name: F.round(name, 3) for name in summary.columns if name.endswith("_ms")
    }
    out_dir = out_dir or new_scratch_path(spark, "exports")
    write_csv(summary.withColumns(rounded_cols), f"{out_dir}/latency_summary")
    return summary


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50 and p99 latency per API and hour, with at most 0.01 percent rank error."""
    return latency.compute_hourly_latency(read_table(spark, data_dir, "call_log"))
