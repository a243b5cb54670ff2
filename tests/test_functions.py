"""Test column expressions and option pricing helpers."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.rows import column, make_dataframe, spot_bar
from tickwarden.functions import clock
from tickwarden.functions.anomaly import (
    DESCRIPTIONS,
    Anomaly,
    decode_anomalies,
    encode_anomalies,
)
from tickwarden.functions.black76 import normal_cdf, solve_total_volatility
from tickwarden.functions.prices import unbounded_ratio


def test_anomaly_codes_decode_in_ascending_bit_order(spark):
    codes_df = spark.createDataFrame(
        enumerate([None, 0, 10, 16385, 128]), "seq int, anomaly_code int"
    )
    assert column(codes_df.withColumn("texts", decode_anomalies()), "texts") == [
        [],
        [],
        [DESCRIPTIONS[Anomaly.DUPLICATE_TIME], DESCRIPTIONS[Anomaly.OHLC]],
        [DESCRIPTIONS[Anomaly.BACKWARD_JUMP], DESCRIPTIONS[Anomaly.MISPLACED]],
        [],
    ]


def test_encode_anomalies_ignores_null_conditions_and_already_set_bits(spark):
    conditions = {Anomaly.OHLC: lit(True), Anomaly.STALE: lit(None).cast("boolean")}
    assert (
        spark.sql("SELECT 9 AS code")
        .select(encode_anomalies(conditions, onto="code"))
        .first()[0]
        == 9
    )


def test_division_by_zero_returns_signed_infinity(spark):
    pairs = [(6.0, 3.0), (1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (None, 0.0), (1.0, None)]
    df = spark.createDataFrame(pairs, "a double, b double")
    ratios = [row[0] for row in df.select(unbounded_ratio(df.a, df.b)).collect()]
    assert ratios == [2.0, math.inf, -math.inf, None, None, None]


@pytest.mark.parametrize(
    ("ts", "floor", "ceiling"),
    [
        ("2026-03-23 09:15:00", "2026-03-23 09:15", "2026-03-23 09:15"),
        ("2026-03-23 09:15:00.000001", "2026-03-23 09:15", "2026-03-23 09:20"),
        ("2026-03-08 01:58:30", "2026-03-08 01:55", "2026-03-08 02:00"),
        ("1969-12-31 23:57:00", "1969-12-31 23:55", "1970-01-01 00:00"),
    ],
)
def test_rounding_to_five_minutes(spark, ts, floor, ceiling):
    df = make_dataframe(spark, "spot_bars", [spot_bar(datetime.fromisoformat(ts), 1.0)])
    rounded_df = df.select(
        clock.floor_to_minutes(df.ts, 5), clock.ceil_to_minutes(df.ts, 5)
    )
    assert rounded_df.first() == (
        datetime.fromisoformat(floor),
        datetime.fromisoformat(ceiling),
    )


def test_time_to_expiry_ignores_daylight_saving(spark):
    df = make_dataframe(
        spark, "spot_bars", [spot_bar(datetime(2026, 3, 7, 15, 30), 1.0)]
    )
    years = [clock.time_to_expiry(df.ts, lit(date(2026, 3, day))) for day in (9, 6)]
    assert df.select(*years).first() == (2 / 365, -1 / 365)


def test_normal_cdf_matches_erfc_reference():
    points = np.linspace(-45, 45, 2001)
    expected = [math.erfc(-x / math.sqrt(2)) / 2 for x in points]
    np.testing.assert_allclose(normal_cdf(points), expected, rtol=0, atol=1e-14)


def test_volatility_solver_converges_across_full_price_range():
    normalized_prices = [1e-300, 1e-12, 1e-6, 0.001, 0.1, 0.9, 1 - 1e-9]
    log_moneyness, target_price = (
        axis.ravel()
        for axis in np.meshgrid([0, 1e-6, 0.01, 0.3, 2.3, 10], normalized_prices)
    )
    total_vol = solve_total_volatility(log_moneyness, target_price)
    d1 = total_vol / 2 - log_moneyness / total_vol
    assert (total_vol > 0).all()
    model_price = normal_cdf(d1) - np.exp(log_moneyness) * normal_cdf(d1 - total_vol)
    np.testing.assert_allclose(model_price, target_price, rtol=1e-9, atol=1e-13)
    assert np.isnan(
        solve_total_volatility(np.array([0.1, np.nan]), np.array([np.nan, 0.5]))
    ).all()
