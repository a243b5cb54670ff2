"""Anomaly reports on validated rows: descriptions, counts per symbol, and code combinations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
)

from tickwarden.functions.anomaly import (
    REPAIRS,
    decode_anomalies,
    describe_anomalies,
    has_anomaly,
)
from tickwarden.operators.frames import SYMBOL_TS_KEYS, filter_flagged, union_with_label


def union_market_codes(
    spot: DataFrame, futures: DataFrame, options: DataFrame
) -> DataFrame:
    """Union the anomaly codes of the three validated feeds as input for the reports below.

    ``futures`` must have one row per bar, not one per leg.
    """
    feeds = {"spot": spot, "futures": futures, "options": options}
    return union_with_label(
        "source_table", feeds, "seq", *SYMBOL_TS_KEYS, "anomaly_code"
    )


def anomaly_report(codes: DataFrame) -> DataFrame:
    """Explode each flagged row into one row per anomaly, with its description."""
    return (
        filter_flagged(codes)
        .select("*", inline(describe_anomalies()))
        .select(
            "source_table",
            "seq",
            "anomaly_bit",
            *SYMBOL_TS_KEYS,
            "anomaly_type",
            "anomaly_code"
        )
    )


def anomaly_counts(codes: DataFrame) -> DataFrame:
    """Count rows, flagged rows, anomalies and repaired rows per market and symbol."""
    return codes.groupBy("source_table", "symbol").agg(
        count("*").alias("n_rows"),
        count_if(col("anomaly_code") > 0).alias("n_flagged"),
        F.sum(bit_count("anomaly_code")).alias("n_faults"),
        count_if(has_anomaly(REPAIRS)).alias("n_repaired"),
        bit_or("anomaly_code").alias("all_bits"),
    )


def summarize_code_combinations(codes: DataFrame) -> DataFrame:
    """Count rows and distinct symbols per market and anomaly code, with decoded descriptions."""
    return (
        codes.groupBy("source_table", "anomaly_code")
        .agg(count("*").alias("n_rows"), count_distinct("symbol").alias("n_symbols"))
        .withColumn("descriptions", decode_anomalies())
        .select("source_table", "anomaly_code", "descriptions", "n_rows", "n_symbols")
    )
