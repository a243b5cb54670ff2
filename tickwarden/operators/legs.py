"""Reshape futures bars between wide format (both months per row) and long format (one per row)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

LEGS = ("near", "mid")

# Long-format column name -> suffix after ``near_month_`` or ``mid_month_`` in the wide format.
LEG_FIELDS = {
    "expiry": "expiry",
    "open_px": "open",
    "high_px": "high",
    "low_px": "low",
    "close_px": "close",
    "volume": "volume",
}


def _wide_column_names(leg: str) -> dict[str, str]:
    return {
        long_col: f"{leg}_month_{suffix}" for long_col, suffix in LEG_FIELDS.items()
    }


def unpivot_futures(wide_df: DataFrame, label: str = "contract_type") -> DataFrame:
    """Unpivot each bar into ``near`` and ``mid`` rows tagged in ``label``, keeping shared columns."""
    leg_structs = [
        struct(
            lit(leg).alias(label),
            *[
                col(wide_col).alias(long_col)
                for long_col, wide_col in _wide_column_names(leg).items()
            ],
        )
        for leg in LEGS
    ]
    leg_cols = {
        wide_col for leg in LEGS for wide_col in _wide_column_names(leg).values()
    }
    return wide_df.select("*", inline(array(*leg_structs))).drop(*leg_cols)


def select_futures_leg(long_df: DataFrame, leg: str) -> DataFrame:
    """Select one leg of the stored table with wide column names, scanning only its partitions."""
    leg_df = long_df.filter(col("contract_type") == leg).drop("contract_type")
    return leg_df.withColumnsRenamed(_wide_column_names(leg))


def pivot_futures(long_df: DataFrame) -> DataFrame:
    """Pivot back to wide format. The join key includes ``seq``, so duplicate bars stay separate."""
    near, mid = (select_futures_leg(long_df, leg) for leg in LEGS)
    return near.join(mid, [name for name in near.columns if name in mid.columns])
