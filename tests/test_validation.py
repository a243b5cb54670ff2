"""Tests for anomaly detection and repair rules, using inputs small enough to verify by hand."""

import pytest

from tests.compare import assert_same_rows, physical_plan
from tests.rows import at, column, make_dataframe, futures_bar, quote, spot_bar
from tickwarden.operators.frames import with_trade_date
from tickwarden.operators.legs import pivot_futures, unpivot_futures
from tickwarden.operators.repairs import (
    FILL_REASON,
    MEAN_REASON,
    replaced_values,
    undo_repairs,
)
from tickwarden.operators.validation import (
    BarLimits,
    validate_futures,
    validate_options,
    validate_spot,
)
from tickwarden.sources.tables import read_table


def make_minute_bars(spark, closes):
    return make_dataframe(
        spark, "spot_bars", [spot_bar(at(i), close) for i, close in enumerate(closes)]
    )


@pytest.mark.parametrize(
    ("closes", "repaired", "codes"),
    [
        pytest.param([100], [100], [0], id="single bar"),
        pytest.param([100, 110, 100], [100, 100, 100], [0, 16384, 0], id="peak"),
        pytest.param([100, 0, 100], [100, 100, 100], [0, 16384, 0], id="dip to zero"),
        pytest.param([0, 0, 0], [0, 0, 0], [0, 0, 0], id="zero over zero is no move"),
        pytest.param([0, 90], [0, 45], [0, 16], id="leaving zero is a spike"),
        pytest.param(
            [100, 100, 130, 130], [100, 100, 110, 130], [0, 0, 16, 0], id="lasting jump"
        ),
        pytest.param(
            [100, None, 130], [100, None, 130], [0, 0, 0], id="null is not skipped"
        ),
        pytest.param(
            [None, 100, 130], [None, 100, 115], [0, 0, 16], id="mean skips null"
        ),
        pytest.param(
            [100, 130, 70, 100],
            [100, 100, 110, 110],
            [0, 16384, 16400, 16],
            id="replacements do not cascade",
        ),
    ],
)
def test_repairs(spark, closes, repaired, codes):
    validated_rows = (
        validate_spot(make_minute_bars(spark, closes)).orderBy("seq").collect()
    )
    assert [bar.close_px for bar in validated_rows] == repaired
    assert [bar.anomaly_code for bar in validated_rows] == codes


def test_timestamp_checks_use_arrival_order(spark):
    timestamps = [at(0), at(1), at(1), at(3), at(0, day=1), None, at(5), at(1, day=1)]
    bars = make_dataframe(spark, "spot_bars", [spot_bar(ts, 100) for ts in timestamps])
    assert column(validate_spot(bars), "anomaly_code") == [0, 2, 2, 4, 0, 1 + 4, 0]


def test_symbols_are_validated_independently(spark):
    records = [
        spot_bar(at(0), 100),
        spot_bar(at(0), 900, symbol="XYZ"),
        spot_bar(at(1), 100),
    ]
    assert column(
        validate_spot(make_dataframe(spark, "spot_bars", records)), "anomaly_code"
    ) == [0, 0, 0]


def test_limits_are_configurable(spark):
    validated_df = validate_spot(
        make_minute_bars(spark, [100, 110, 100]), BarLimits(max_move=0.2)
    )
    assert column(validated_df, "anomaly_code") == [0, 0, 0]


def test_open_price_is_validated_only_for_spot(spark):
    spot = make_dataframe(spark, "spot_bars", [spot_bar(at(0), 100, open_px=101)])
    futures = make_dataframe(
        spark, "futures_bars", [futures_bar(at(0), 100, near_month_open=101)]
    )
    assert column(validate_spot(spot), "anomaly_code") == [8]
    assert column(validate_futures(futures), "anomaly_code") == [0]


def test_stale_price_flag_requires_five_consecutive_traded_bars(spark):
    volumes = [1, 1, 1, 1, 1, 0, 1, 1, 1, 1, 1, 1]
    records = [
        futures_bar(at(i), 100, near_month_volume=v) for i, v in enumerate(volumes)
    ]
    validated_df = validate_futures(
        make_dataframe(spark, "futures_bars", [*records, futures_bar(at(0, 1), 100)])
    )
    assert column(validated_df, "anomaly_code") == [0] * 10 + [64, 64, 0]


def test_near_leg_spike_triggers_repair_of_both_legs(spark):
    closes = [(100, 101), (110, 111), (100, 101), (100, 120)]
    records = [
        futures_bar(at(i), near, mid_month_close=mid, mid_month_high=mid)
        for i, (near, mid) in enumerate(closes)
    ]
    validated_rows = (
        validate_futures(make_dataframe(spark, "futures_bars", records))
        .orderBy("seq")
        .collect()
    )
    assert [bar.mid_month_close for bar in validated_rows] == [101, 101, 101, 120]
    assert [bar.anomaly_code for bar in validated_rows] == [0, 16384, 0, 32]


def test_audit_records_values_before_each_repair(spark):
    audit_df = replaced_values(
        validate_spot(make_minute_bars(spark, [100, 130, 70, 100]))
    )
    entries = (
        audit_df.filter("seq = 2")
        .select("deleted_reason", "close_px", "anomaly_code")
        .collect()
    )
    assert sorted(entries) == [(FILL_REASON, 70, 0), (MEAN_REASON, 130, 16384)]


def test_repairs_can_be_undone(spark, dirty_dir):
    bars = read_table(spark, dirty_dir, "futures_bars")
    assert_same_rows(undo_repairs(validate_futures(bars)), with_trade_date(bars))


def test_futures_unpivot_pivot_round_trip(spark, dirty_dir):
    bars = with_trade_date(read_table(spark, dirty_dir, "futures_bars"))
    assert_same_rows(pivot_futures(unpivot_futures(bars)), bars)


def test_validation_shuffles_once(spark, sample_dir):
    plan = physical_plan(
        validate_futures(read_table(spark, sample_dir, "futures_bars"))
    )
    assert plan.count("hashpartitioning") == 1


def test_option_timestamps_are_validated_per_contract(spark):
    records = [
        quote(at(5), "CE", 9),
        quote(at(0), "PE", 9),
        quote(at(0), "CE", 9, low_px=10),
        quote(at(0), "ce", 9),
        quote(at(0), "PE", 9, strike=-1),
    ]
    quotes = make_dataframe(spark, "option_quotes", records)
    assert column(validate_options(quotes), "anomaly_code") == [0, 0, 1 + 8]
    assert column(validate_options(quotes, check_contracts=True), "anomaly_code") == [
        128,
        0,
        9,
    ]
