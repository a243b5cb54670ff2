"""Job tests with hand-computed results. Each covers a positive case, a near miss and a null."""

from datetime import date, datetime

import pytest
from pytest import approx

from tests.rows import (
    EXPIRY,
    at,
    make_delivery_records,
    futures_bar,
    quote,
    spot_bar,
    write_tables,
)
from tickwarden.catalog import jobs

DAY = at(0).date()
SETTLEMENT = datetime(2026, 3, 26, 15, 30)


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_job(job_name, **tables):
        data_dir = write_tables(tmp_path_factory.mktemp("example"), **tables)
        return sorted(map(tuple, jobs()[job_name](spark, data_dir).collect()))

    return run_job


def session(end, day=0, is_open=True):
    hours = {"session_start": "09:15", "session_end": end}
    return {"cal_date": at(0, day).date(), "is_trading_day": is_open, **hours}


def series(make_bar, closes, step=1):
    return [make_bar(at(step * i), close) for i, close in enumerate(closes)]


def chain(call_closes, step=1):
    """Build call and put quotes for a single strike, with the put price fixed at 1."""
    return [
        quote(at(step * i), side, close)
        for i, call_close in enumerate(call_closes)
        for side, close in (("CE", call_close), ("PE", 1))
    ]


def test_flags_spot_jump_unconfirmed_by_derivatives(run):
    """Spot moves by 51, 50, 60 and 60; futures by 15, 0, 16 and null; options are unchanged."""
    assert run(
        "triangulate_delta",
        spot_bars=series(spot_bar, [20_000, 20_051, 20_101, 20_161, 20_221]),
        futures_bars=series(futures_bar, [20_000, 20_015, 20_015, 20_031, None]),
        option_quotes=chain([100] * 5),
    ) == [("ABC", at(1), 2048)]


@pytest.mark.parametrize(
    ("call", "bits"), [(987.0, [256]), (987.1, []), (1069.9, [512]), (None, [])]
)
def test_put_call_parity_one_year_before_expiry(run, call, bits):
    """Expected values use exp(-0.065) = 0.937067 and exp(0.053) = 1.054430.

    The implied call minus put is 937.07 for futures at 21,000 and 1,118.89 for spot at 20,100.
    """
    violations = run(
        "triangulate_parity",
        spot_bars=[spot_bar(SETTLEMENT, 20_100)],
        futures_bars=[
            futures_bar(SETTLEMENT, 21_000, near_month_expiry=date(2027, 3, 26))
        ],
        option_quotes=[quote(SETTLEMENT, "CE", call), quote(SETTLEMENT, "PE", 0)],
        vol_index=[{"ts": SETTLEMENT, "vix_close": 15.0}],
    )
    assert violations == [("ABC", SETTLEMENT, bit) for bit in bits]


def test_exports_isolated_option_anomaly(run):
    """0.14 times the error must exceed 50, so the error must exceed 357.14."""
    calls = [quote(SETTLEMENT, "CE", close) for close in (458, 457, None)]
    assert run(
        "export_isolated_options",
        spot_bars=[spot_bar(SETTLEMENT, close) for close in (20_002, 20_003)],
        futures_bars=[futures_bar(SETTLEMENT, 20_000)],
        option_quotes=[*calls, quote(SETTLEMENT, "PE", 100)],
        vol_index=[{"ts": SETTLEMENT, "vix_close": 15.0}],
    ) == [(0, 3, 0, 0, 0, "ABC", SETTLEMENT, EXPIRY, 20_000, 458, 100, 15, 358)]


def test_spikes_by_horizon(run):
    assert run(
        "attribute_spikes_by_horizon",
        spot_bars=series(spot_bar, [900, 900, 950, 1_020, None], step=5),
        futures_bars=series(futures_bar, [900, 951, 951, 1_021, 2_000], step=5),
        option_quotes=chain([100, 115, 115, 115, 115], step=5),
    ) == [
        ("ABC", at(5), 5, 0, 51, 15, "futures"),
        ("ABC", at(15), 5, 70, 70, 0, "options"),
        ("ABC", at(15), 15, 120, 121, 15, "options"),
    ]


def test_flags_basis_outlier(run):
    """A single outlier among zeros has a z-score of 3.75 with 16 samples and 2.85 with 10."""
    basis_by_symbol = {"ABC": [16, None] + [0] * 15, "XYZ": [16] + [0] * 9}
    samples = [
        (symbol, at(i), basis)
        for symbol, values in basis_by_symbol.items()
        for i, basis in enumerate(values)
    ]
    assert run(
        "basis_stability",
        spot_bars=[spot_bar(ts, 0, symbol=symbol) for symbol, ts, _ in samples],
        futures_bars=[
            futures_bar(ts, basis, symbol=symbol) for symbol, ts, basis in samples
        ],
    ) == [(0, 0, "ABC", at(0), 16, approx(1 + 3 * 4))]


def test_premiums_below_intrinsic_value(run):
    quotes = [quote(at(0), "CE", close) for close in (97.9, 98, None)]
    quotes += [quote(at(0), side, 1, strike=20_200) for side in ("PE", "pe", "CE")]
    assert run(
        "intrinsic_violations",
        option_quotes=quotes,
        spot_bars=[spot_bar(at(0), 20_100)],
    ) == [
        (0, 0, "ABC", at(0), EXPIRY, 20_000, "CE", 97.9, 20_100, 100),
        (3, 0, "ABC", at(0), EXPIRY, 20_200, "PE", 1, 20_100, 100),
    ]


def test_missing_candles_up_to_session_close(run):
    calendar = [session("15:30") | {"session_start": "15:27"}]
    bars = [(at(372), None), (at(373.5), 1), (at(374), 1), (None, 1)]
    tables = {
        "trading_calendar": calendar,
        "spot_bars": [spot_bar(*bar) for bar in bars],
        "futures_bars": [futures_bar(*bar) for bar in bars],
    }
    assert run("missing_candles_spot", **tables) == [("ABC", at(373)), ("ABC", at(375))]
    assert run("missing_candles_futures", **tables) == [("ABC", at(373))]


def test_feed_outages(run):
    assert run(
        "feed_outages",
        trading_calendar=[session("09:21")],
        spot_bars=[spot_bar(ts, None) for ts in (at(0), at(2.5), at(4), at(5), None)],
        futures_bars=[futures_bar(at(minute), 1) for minute in (0, 1, 3, 4, 5)],
    ) == [("futures", "ABC", at(2), at(2), 1, 0), ("spot", "ABC", at(1), at(3), 3, 2)]


def test_forward_fills_missing_candles(run):
    bars = [
        (at(0), None),
        (at(1), 5),
        (at(1), 6),
        (at(2), None),
        (at(2.5), 9),
        (at(3), 7),
        (at(4), 8),
    ]
    assert run(
        "fill_missing_candles",
        trading_calendar=[session("09:19")],
        spot_bars=[spot_bar(*bar) for bar in bars],
    ) == [
        ("ABC", at(1), 6, 6, 6, 6, 10, False),
        ("ABC", at(2), 6, 6, 6, 6, 0, True),
        ("ABC", at(3), 7, 7, 7, 7, 10, False),
    ]


def test_missing_snapshots(run):
    quotes = [quote(ts, None, None) for ts in (at(9.9), at(15), None)]
    assert run(
        "missing_snapshots", trading_calendar=[session("09:35")], option_quotes=quotes
    ) == [
        ("ABC", at(0), None),
        ("ABC", at(10), at(9.9)),
    ]


def test_vendor_delivery_gaps(run):
    lines = ["2026-03-23 09:15:00,,,,,", "2026-03-23 09:16:00,NaN,1,1,1,1"]
    assert run(
        "audit_vendor_gaps",
        trading_calendar=[session("09:18"), session(None, day=1)],
        vendor_lines=make_delivery_records("spot/ABC/2026-03-23.csv", lines),
        spot_bars=[spot_bar(at(1), None), spot_bar(at(2.5), 1)],
    ) == [("spot", "ABC", DAY, 3, at(1), at(3), 1)]


def test_request_outcomes(run):
    expected_outcomes = {
        ("ABC", None): "invalid",
        (None, at(0)): "invalid",
        ("ABC", at(0)): "served",
        ("abc", at(0)): "unknown_symbol",
        ("ABC", at(0, day=9)): "outside_calendar",
        ("ABC", at(0, day=1)): "market_closed",
        ("ABC", at(-0.5)): "pre_open",
        ("ABC", at(375)): "after_close",
        ("ABC", at(0.5)): "off_minute",
        ("ABC", at(374)): "missing_bar",
    }
    assert run(
        "request_outcomes",
        trading_calendar=[session("15:30"), session("15:30", day=1, is_open=False)],
        spot_bars=[spot_bar(at(0), None)] * 2,
        access_requests=[
            {"request_id": i, "api_name": "get_price", "symbol": symbol, "req_ts": ts}
            for i, (symbol, ts) in enumerate(expected_outcomes)
        ],
    ) == [
        (i, "get_price", outcome)
        for i, outcome in enumerate(expected_outcomes.values())
    ]


def test_changes_between_deliveries(run):
    versions = [["a", "b"], ["a", "b"], ["b", "a"], ["a", "a", "a", "", "b\r"]]
    lines = [
        line
        for day, texts in enumerate(versions)
        for line in make_delivery_records("x.csv", texts, day)
    ]
    assert [row[2:] for row in run("manifest_changes", vendor_lines=lines)] == [
        ("new", 3, 3, 0),
        ("unchanged", 3, 0, 0),
        ("changed", 3, 0, 0),
        ("changed", 6, 4, 1),
    ]


def test_return_spikes(run):
    bars = series(spot_bar, [1_024, 1_032, None, 1_024, 1_029, 0, 5])
    assert run("return_spikes", spot_bars=bars) == [
        (1, "ABC", at(1), 1_024, 1_032, 1 / 128, False),
        (5, "ABC", at(5), 1_029, 0, -1, True),
    ]


def test_return_matrix(run):
    rows = run(
        "return_matrix", spot_bars=series(spot_bar, [8, 4, None, 0, 2, 16], step=7)
    )
    assert [row[4:] for row in rows] == [
        (None, None, None, None),
        (0.5, None, None, None),
        (None, None, None, None),
        (None, 1, 1, None),
        (None, None, 0.5, None),
        (7, None, None, 1),
    ]


def test_top_volatile_bars(run):
    bars = series(spot_bar, [16, 32, None, 16, 8, 10, 10, 0, 9], step=5)
    assert [
        (row[2], row[3], row[-1]) for row in run("top_volatile_bars", spot_bars=bars)
    ] == [
        (1, at(5), 1),
        (2, at(35), -1),
        (3, at(15), -0.5),
        (4, at(20), -0.5),
        (5, at(25), 0.25),
    ]


def test_rule_accuracy(run):
    """Bars 0, 1 and 3 have low > high. Bar 1 is marked valid on review; bar 3 has no verdict."""
    bars = [
        spot_bar(at(i), 1_000, low_px=low)
        for i, low in enumerate([1_001, 1_001, 1_000, 1_001])
    ]
    verdicts = [(0, True), (0, None), (1, True), (1, False), (2, True), (3, None)]
    reviews = [
        {"review_id": i, "spot_seq": seq, "reviewed_at": at(i), "is_bad": is_bad}
        for i, (seq, is_bad) in enumerate(verdicts)
    ]
    metrics_by_rule = {
        bit: tuple(metrics)
        for bit, *metrics in run("rule_accuracy", spot_bars=bars, tick_reviews=reviews)
    }
    assert metrics_by_rule.pop(8) == (1, 1, 1, 0.5, 0.5)
    assert set(metrics_by_rule.values()) == {(0, 0, 2, None, 0)}
