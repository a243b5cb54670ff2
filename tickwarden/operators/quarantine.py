"""Quarantine rules. ``filter_valid_rows`` and ``filter_rejected_rows`` split a table losslessly."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, when

# Maps each rejection reason to the SQL condition a row must meet. A null result counts as failure.
Rules = Mapping[str, str]

TIME_RULES: Rules = {"no time": "ts IS NOT NULL"}
FLOW_RULES: Rules = {"no date": "flow_date IS NOT NULL"}
QUOTE_RULES: Rules = {
    **TIME_RULES,
    "missing or negative strike": "strike >= 0",
    "side is not CE or PE": "side IN ('CE', 'PE')",
}
QUOTE_KEY_RULES: Rules = {
    **TIME_RULES,
    "no strike": "strike IS NOT NULL",
    "no side": "side IS NOT NULL",
}

# Validation rules for each main warehouse table.
RULES_BY_TABLE: Mapping[str, Rules] = {
    "spot": TIME_RULES,
    "futures": TIME_RULES,
    "options": QUOTE_RULES,
    "vix": TIME_RULES,
    "fii_dii": FLOW_RULES,
}


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(" AND ".join(rules.values()))


def filter_rejected_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail any rule, unchanged, with the first failed rule as ``reason``."""
    failures = {
        reason: f"({condition}) IS NOT TRUE" for reason, condition in rules.items()
    }
    reasons = [when(expr(failed), reason) for reason, failed in failures.items()]
    return df.filter(" OR ".join(failures.values())).withColumn(
        "reason", coalesce(*reasons)
    )
