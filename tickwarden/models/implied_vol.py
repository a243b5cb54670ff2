"""Compute implied volatility from option prices for comparison with the vendor's values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, log, sqrt, try_divide, when

from tickwarden.functions.black76 import implied_total_volatility
from tickwarden.functions.parity import DEFAULT_PARITY_MODEL, ParityModel
from tickwarden.functions.prices import is_call, is_call_or_put
from tickwarden.operators.frames import (
    SYMBOL_TS_KEYS,
    join_aggregate,
    get_latest_spot_closes,
)


def solve_implied_vol(
    quotes: DataFrame, spot: DataFrame, model: ParityModel = DEFAULT_PARITY_MODEL
) -> DataFrame:
    """Solve for the Black-76 implied volatility of each unexpired call and put from its close.

    ``solved_iv`` is null when there is no solution: the spot close is missing or not positive, or
    the premium is not strictly between the option's no-arbitrage bounds.
    """
    premium, strike, forward, discount = map(
        col, ("close_px", "strike", "forward", "discount")
    )
    payoff = when(is_call(), forward - strike).otherwise(strike - forward)
    lower_bound = discount * greatest(payoff, lit(0.0))
    upper_bound = discount * when(is_call(), forward).otherwise(strike)
    is_solvable = (
        (col("spot_close") > 0) & (premium > lower_bound) & (premium < upper_bound)
    )
    scaled_time_value = when(
        is_solvable,
        try_divide(premium - lower_bound, discount * least(forward, strike)),
    )
    total_vol = implied_total_volatility(
        F.abs(log(try_divide(forward, strike))), scaled_time_value
    )
    return (
        join_aggregate(quotes, get_latest_spot_closes(spot), SYMBOL_TS_KEYS, "left")
        .withColumns(model.time_terms("expiry"))
        .filter(is_call_or_put() & (strike > 0) & (col("t_years") > 0))
        .withColumn("forward", model.forward())
        .select(
            "seq",
            *SYMBOL_TS_KEYS,
            "expiry",
            "strike",
            "side",
            "close_px",
            col("iv").alias("vendor_iv"),
            try_divide(total_vol, sqrt("t_years")).alias("solved_iv"),
        )
    )
