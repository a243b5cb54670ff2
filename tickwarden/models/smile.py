"""Fit a quadratic volatility smile to each option snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr, log

from tickwarden.functions.prices import is_call_or_put
from tickwarden.operators.frames import (
    SYMBOL_TS_KEYS,
    get_latest_spot_closes,
    drop_null_timestamps,
)

SNAPSHOT_KEYS = ["symbol", "expiry", "ts"]


def _third_moment(value: str) -> str:
    return f"zeroifnull(skewness({value})) * pow(var_pop({value}), 1.5)"


# Let z = ln(strike), u = z - mean(z) and v = iv - mean(iv); ``uuv`` is the mean of u * u * v.
# Spark has no such aggregate, so derive it from (u + w)^3 - (u - w)^3 = 6 * u * u * w + 2 * w^3,
# where w = v / 100 has roughly the same magnitude as u.
_MOMENT_EXPRS = {
    "n_points": "count(*)",
    "mean_iv": "avg(iv)",
    "mean_z": "avg(z)",
    "uu": "var_pop(z)",
    "skew": "skewness(z)",
    "excess": "kurtosis(z)",
    "vv": "var_pop(iv)",
    "uv": "covar_pop(z, iv)",
    "uuv": "({} - {} - 2 * {}) * 100 / 6".format(
        *map(_third_moment, ("z + iv / 100", "z - iv / 100", "iv / 100"))
    ),
}
# Regress v on u (``trend``) and on the component of u * u orthogonal to u (``bend``), then convert
# to coefficients in x = ln(strike / spot). Order matters: each entry may reference earlier ones.
_SOLUTION_EXPRS = {
    "trend": "zeroifnull(try_divide(uv, uu))",
    "lean": "zeroifnull(skew) * sqrt(uu)",
    "bend": "uuv - lean * uv",
    "coef_2": "zeroifnull(try_divide(bend, uu * uu * (excess + 2 - skew * skew)))",
    "slope": "trend - coef_2 * lean",
    "mean_x": "mean_z - ln(spot_close)",
    "coef_1": "slope - 2 * coef_2 * mean_x",
    "coef_0": "mean_iv - slope * mean_x + coef_2 * (mean_x * mean_x - uu)",
    "rmse": "sqrt(greatest(vv - trend * uv - coef_2 * bend, 0))",
}


def fit_iv_smile(
    quotes: DataFrame, spot: DataFrame, max_iv: float = 1.5, min_strikes: int = 4
) -> DataFrame:
    """Fit iv as a least-squares quadratic in x = ln(strike / spot) per symbol, expiry and time.

    The fit uses only central moments, which are numerically stable for closely spaced strikes.
    The spot price only shifts x, so each chain is aggregated to one row before any join.
    """
    is_valid = is_call_or_put() & expr("strike > 0 AND iv > 0") & (col("iv") <= max_iv)
    snapshots = (
        drop_null_timestamps(quotes)
        .filter(is_valid)
        .withColumn("z", log("strike"))
        .groupBy(*SNAPSHOT_KEYS)
    )
    eligible_snapshots = snapshots.agg(
        count_distinct("strike").alias("n_strikes")
    ).filter(col("n_strikes") >= min_strikes)
    fits = (
        snapshots.agg(
            *[expr(moment).alias(name) for name, moment in _MOMENT_EXPRS.items()]
        )
        .join(eligible_snapshots, SNAPSHOT_KEYS)
        .join(get_latest_spot_closes(spot).filter("spot_close > 0"), SYMBOL_TS_KEYS)
    )
    for name, formula in _SOLUTION_EXPRS.items():
        fits = fits.withColumn(name, expr(formula))
    return fits.select(
        *SNAPSHOT_KEYS, "n_points", "mean_iv", "coef_0", "coef_1", "coef_2", "rmse"
    )
