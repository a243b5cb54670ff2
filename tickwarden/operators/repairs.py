"""Imputation of anomalous prices, with an audit trail of the replaced values.

Each repair backs up the prices it overwrites in a struct column on the same row, which is null for
unrepaired rows. Both the audit trail and the raw prices can be derived from these without a join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tickwarden.functions.anomaly import REPAIRS, Anomaly, has_anomaly, clear_anomalies

BEFORE_FILL = "before_fill"
BEFORE_MEAN = "before_mean"

# Values of ``deleted_reason`` in the audit tables.
FILL_REASON = "Misplaced Value (Bit 16384)"
MEAN_REASON = "Price Spike 3-period MA (Bit 16)"


def impute_previous(
    bars: DataFrame, needs_repair: Column, price_cols: Sequence[str], prev_col: str
) -> DataFrame:
    """Replace flagged rows' prices with those in the struct ``prev_col``, including nulls."""
    return _replace(
        bars,
        needs_repair,
        {price: f"{prev_col}.{price}" for price in price_cols},
        BEFORE_FILL,
    )


def impute_moving_mean(
    bars: DataFrame,
    needs_repair: Column,
    price_cols: Sequence[str],
    lag_cols: Sequence[str],
) -> DataFrame:
    """Replace flagged prices with the mean of the row and ``lag_cols`` structs, ignoring nulls."""

    def mean_sql(price: str) -> str:
        values = [*[f"{lag_col}.{price}" for lag_col in lag_cols], price]
        total = " + ".join(f"zeroifnull({value})" for value in values)
        count = " + ".join(f"int({value} IS NOT NULL)" for value in values)
        return f"try_divide({total}, {count})"

    return _replace(
        bars,
        needs_repair,
        {price: mean_sql(price) for price in price_cols},
        BEFORE_MEAN,
    )


def _replace(
    bars: DataFrame,
    needs_repair: Column,
    replacements: Mapping[str, str],
    backup_col: str,
) -> DataFrame:
    repaired = {
        price: expr(f"IF({backup_col} IS NULL, {price}, {value})")
        for price, value in replacements.items()
    }
    return bars.withColumn(
        backup_col, when(needs_repair, struct(*replacements))
    ).withColumns(repaired)


def get_repair_conditions() -> Mapping[Anomaly, Column]:
    """Map each repair's anomaly bit to a condition that is true where the repair was applied."""
    return {
        Anomaly.MISPLACED: isnotnull(BEFORE_FILL),
        Anomaly.PRICE_SPIKE: isnotnull(BEFORE_MEAN),
    }


def _repaired_price_columns(validated: DataFrame) -> list[str]:
    return validated.schema[BEFORE_FILL].dataType.fieldNames()


def undo_repairs(validated: DataFrame) -> DataFrame:
    """Restore validated bars to their raw form so they can be revalidated."""
    originals = {
        price: when(has_anomaly(Anomaly.MISPLACED), col(BEFORE_FILL)[price])
        .when(has_anomaly(Anomaly.PRICE_SPIKE), col(BEFORE_MEAN)[price])
        .otherwise(col(price))
        for price in _repaired_price_columns(validated)
    }
    return validated.withColumns(originals).drop(
        "anomaly_code", BEFORE_FILL, BEFORE_MEAN
    )


def replaced_values(validated: DataFrame) -> DataFrame:
    """Return one audit row per repair, with its reason and the prices and code just before it."""
    steps = [
        (Anomaly.MISPLACED, BEFORE_FILL, FILL_REASON, clear_anomalies(REPAIRS)),
        (
            Anomaly.PRICE_SPIKE,
            BEFORE_MEAN,
            MEAN_REASON,
            clear_anomalies(Anomaly.PRICE_SPIKE),
        ),
    ]
    audit_entries = [
        when(
            has_anomaly(bit),
            struct(
                f"{backup_col}.*",
                code.alias("anomaly_code"),
                lit(reason).alias("deleted_reason"),
            ),
        )
        for bit, backup_col, reason, code in steps
    ]
    changed_cols = {
        *_repaired_price_columns(validated),
        "anomaly_code",
        BEFORE_FILL,
        BEFORE_MEAN,
    }
    return validated.filter(isnotnull(BEFORE_FILL) | isnotnull(BEFORE_MEAN)).select(
        *[column for column in validated.columns if column not in changed_cols],
        inline(array_compact(array(*audit_entries))),
    )
