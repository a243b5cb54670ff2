"""Bit flags that make up a row's ``anomaly_code`` bitmask."""

import operator
from collections.abc import Mapping
from enum import IntFlag
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, lit, when


class Anomaly(IntFlag):
    """One bit per anomaly type. The values are persisted, so they must never be renumbered."""

    BACKWARD_JUMP = 1
    DUPLICATE_TIME = 2
    MISSING_CANDLE = 4
    OHLC = 8
    PRICE_SPIKE = 16
    WIDE_SPREAD = 32
    STALE = 64
    INVALID_CONTRACT = 128
    PARITY_SPOT = 256
    PARITY_FUTURES = 512
    PARITY_OPTIONS = 1024
    DELTA_SPOT = 2048
    DELTA_FUTURES = 4096
    DELTA_OPTIONS = 8192
    MISPLACED = 16384


REPAIRS = Anomaly.MISPLACED | Anomaly.PRICE_SPIKE

# Description of each flag in the anomaly report. Downstream consumers match on these strings.
# The opt-in bit 128 is not reported.
DESCRIPTIONS = {
    Anomaly.BACKWARD_JUMP: "Backward time jump detected",
    Anomaly.DUPLICATE_TIME: "Duplicate timestamp detected",
    Anomaly.MISSING_CANDLE: "Missing expected 1-minute candle (Row inserted to fill gap)",
    Anomaly.OHLC: "OHLC integrity violation (e.g., Low > High)",
    Anomaly.PRICE_SPIKE: "Price spike > 1% in a single candle (Imputed with 3-period MA)",
    Anomaly.WIDE_SPREAD: "Abnormal futures spread (>5% between near and mid month)",
    Anomaly.STALE: "Stale price (No price change for 5+ mins with volume > 0)",
    Anomaly.PARITY_SPOT: "Volatility Triangulation: Isolated Spot Anomaly",
    Anomaly.PARITY_FUTURES: "Volatility Triangulation: Isolated Futures Anomaly",
    Anomaly.PARITY_OPTIONS: "Volatility Triangulation: Isolated Options Anomaly",
    Anomaly.DELTA_SPOT: "Delta Triangulation: Isolated Spot Spike Anomaly",
    Anomaly.DELTA_FUTURES: "Delta Triangulation: Isolated Futures Spike Anomaly",
    Anomaly.DELTA_OPTIONS: "Delta Triangulation: Isolated Options Spike Anomaly",
    Anomaly.MISPLACED: "Isolated peak/dip price spike (Misplaced value deleted and forward filled)",
}


def encode_anomalies(
    conditions: Mapping[Anomaly, Column], onto: str | None = None
) -> Column:
    """Build a bitmask of the flags whose condition is true, ORed with column ``onto`` if given.

    A null condition sets no bit.
    """
    bits = [
        when(condition, flag.value).otherwise(0)
        for flag, condition in conditions.items()
    ]
    bitmask = reduce(operator.add, bits)
    return bitmask.bitwiseOR(col(onto)) if onto else bitmask


def has_anomaly(flags: Anomaly, code_col: str = "anomaly_code") -> Column:
    """Return whether any of the given flags is set in the anomaly code."""
    return col(code_col).bitwiseAND(flags.value) != 0


def clear_anomalies(flags: Anomaly, code_col: str = "anomaly_code") -> Column:
    """Return the anomaly code with the given flags cleared."""
    return col(code_col).bitwiseAND(~flags.value)


def describe_anomalies(code_col: str = "anomaly_code") -> Column:
    """Return an array of (anomaly_bit, anomaly_type) per set bit, ascending; empty for 0 or null."""
    descriptions = arrays_zip(
        lit([flag.value for flag in DESCRIPTIONS]).alias("anomaly_bit"),
        lit(list(DESCRIPTIONS.values())).alias("anomaly_type"),
    )
    return F.filter(
        descriptions, lambda x: col(code_col).bitwiseAND(x["anomaly_bit"]) != 0
    )


def decode_anomalies(code_col: str = "anomaly_code") -> Column:
    """Return the descriptions of the set bits in ascending bit order; empty for 0 or null."""
    return describe_anomalies(code_col)["anomaly_type"]
