"""Black-76 pricing of options on a forward and implied volatility, vectorised with NumPy.

Spark has no built-in normal CDF, so the solver runs on Arrow batches.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module by value with its UDF, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hart's (1968) rational approximation of the normal tail, highest power first.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
_MAX_DEVIATION = 40.0
_MAX_ITERATIONS = 100


def normal_cdf(x: np.ndarray) -> np.ndarray:
    """Compute the standard normal CDF, accurate to about 1e-15."""
    z = np.minimum(np.abs(x), 40.0)
    tail = (
        np.exp(-z * z / 2)
        * np.polyval(_TAIL_NUMERATOR, z)
        / np.polyval(_TAIL_DENOMINATOR, z)
    )
    return np.where(x > 0, 1 - tail, tail)


def solve_total_volatility(moneyness: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve for the total volatility, sigma * sqrt(T), implied by an option's time value.

    Calls and puts with the same strike have the same time value, so one equation covers both. Uses
    Newton's method on the log time value, falling back to bisection if a step leaves the bracket.

    Args:
        moneyness: absolute log-moneyness, abs(ln(forward / strike)).
        target: the undiscounted time value divided by min(forward, strike), from 0 to 1.
            NaN inputs return NaN.
    """
    result = np.full(len(target), np.nan)
    indices = np.flatnonzero(~np.isnan(target) & ~np.isnan(moneyness))
    moneyness, target = moneyness[indices], np.clip(target[indices], 1e-14, 1 - 1e-14)
    low, high = np.zeros(len(indices)), np.full(len(indices), _MAX_DEVIATION)
    vol = np.minimum(
        2.5 * target + moneyness / np.sqrt(1 - 2 * np.log(target)), _MAX_DEVIATION / 2
    )
    with np.errstate(all="ignore"):
        for _ in range(_MAX_ITERATIONS):
            result[indices] = vol
            d1 = vol / 2 - moneyness / vol
            value = normal_cdf(d1) - np.exp(moneyness) * normal_cdf(d1 - vol)
            vega = np.exp(-d1 * d1 / 2) / np.sqrt(2 * np.pi)
            low, high = np.where(value < target, vol, low), np.where(
                value < target, high, vol
            )
            newton_vol = vol - np.log(value / target) * value / vega
            vol = np.where(
                (newton_vol > low) & (newton_vol < high), newton_vol, (low + high) / 2
            )
            unconverged = np.abs(value - target) > 1e-10 * target + 1e-15
            if not unconverged.any():
                break
            indices, moneyness, target, low, high, vol = (
                array[unconverged]
                for array in (indices, moneyness, target, low, high, vol)
            )
    return result


def implied_total_volatility(moneyness: Column, target: Column) -> Column:
    """Apply ``solve_total_volatility`` as a pandas UDF; null if either input is null."""

    @pandas_udf("double")
    def solve(moneyness: pd.Series, target: pd.Series) -> pd.Series:
        return pd.Series(
            solve_total_volatility(moneyness.to_numpy(float), target.to_numpy(float))
        )

    return solve(moneyness, target)
