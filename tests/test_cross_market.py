"""Tests that cross-market checks identify outliers and avoid join explosion on duplicate keys."""

import csv
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr

from tests.compare import assert_matches_reference_sql
from tests.rows import (
    at,
    list_data_files,
    make_dataframe,
    futures_bar,
    quote,
    spot_bar,
    write_tables,
)
from tickwarden.functions.parity import ParityModel
from tickwarden.operators import basis, chain, chain_profile, deltas, parity
from tickwarden.operators.triangulation import validate_triangulation
from tickwarden.plans.crossmarket.levels import (
    export_isolated_bars,
    export_isolated_options,
)
from tickwarden.plans.quality.validate import triangulate_delta
from tickwarden.sources.tables import read_markets

# At the close of the expiry day there is neither carry nor discounting.
SETTLEMENT = datetime(2026, 3, 26, 15, 30)


def write_market_snapshot(
    data_dir, spot_offset, futures_offset, options_offset, vix=15.0, copies=1
):
    """Write tables where each market implies an index level of the strike plus its offset."""
    quotes = [
        quote(SETTLEMENT, "CE", 900 + options_offset),
        quote(SETTLEMENT, "PE", 900),
    ]
    return write_tables(
        data_dir,
        spot_bars=[spot_bar(SETTLEMENT, 20_000 + spot_offset)] * copies,
        futures_bars=[futures_bar(SETTLEMENT, 20_000 + futures_offset)] * copies,
        option_quotes=quotes * copies,
        vol_index=[{"ts": SETTLEMENT, "vix_close": vix}] * copies,
    )


@pytest.mark.parametrize(
    ("levels", "vix", "blamed"),
    [
        ((0, 0, 0), 15.0, []),
        ((51, 0, 0), 15.0, ["spot"]),
        ((50, 0, 0), 15.0, []),
        ((0, -51, 0), 15.0, ["futures"]),
        ((90, 0, 0), 30.0, []),
        ((90, 0, 0), None, []),
        ((90, -90, 0), 15.0, []),
    ],
)
def test_identifies_outlier_market(spark, tmp_path, levels, vix, blamed):
    markets = read_markets(spark, write_market_snapshot(tmp_path, *levels, vix))
    assert [
        row.market for row in parity.find_outlier_minutes(markets).collect()
    ] == blamed


def test_duplicate_rows_do_not_cause_join_explosion(spark, tmp_path):
    """Materializing the Cartesian product of these rows would take years."""
    copies = 50_000
    markets = read_markets(
        spark, write_market_snapshot(tmp_path, -90, 0, 0, copies=copies)
    )
    assert parity.find_outlier_minutes(markets).collect() == [
        ("spot", "ABC", SETTLEMENT)
    ]
    assert parity.find_isolated_bars(markets).first().e_sf == 90
    assert parity.isolated_options(markets).isEmpty()
    assert (
        parity.compute_parity_error_quantiles(markets.futures, markets.options).first()[
            1
        ]
        == copies**3
    )
    assert chain.compute_synthetic_delta(markets.options).first()[2:] == (
        copies**2,
        copies**2 - 1,
        0,
    )
    assert chain_profile.intrinsic_violations(markets.options, markets.spot).isEmpty()
    assert basis.basis_stability(markets.spot, markets.futures).isEmpty()


@pytest.mark.parametrize(("stray_put", "blamed"), [(649.99, []), (650.0, ["spot"])])
def test_conflicting_quotes_do_not_cause_join_explosion(
    spark, tmp_path, stray_put, blamed
):
    """Of billions of pairs, only those with the extra put can be within 50 points of the futures."""
    base_prices = [("CE", 700), ("PE", 200)]
    quotes = [
        quote(SETTLEMENT, side, 1_000 * i + base)
        for side, base in base_prices
        for i in range(50_000)
    ]
    quotes.append(quote(SETTLEMENT, "PE", stray_put))
    markets = read_markets(spark, write_market_snapshot(tmp_path, -90, 0, 0))
    markets = markets._replace(options=make_dataframe(spark, "option_quotes", quotes))
    assert [
        row.market for row in parity.find_outlier_minutes(markets).collect()
    ] == blamed
    assert [
        row.market for row in parity.find_isolated_bars(markets).collect()
    ] == blamed


def test_outliers_among_near_duplicates_match_all_pairs_reference(spark, tmp_path):
    rng = random.Random(2)
    timestamps = [at(minute) for minute in range(300)]
    levels = {ts: rng.uniform(-130, 130) for ts in timestamps}
    data_dir = write_tables(
        tmp_path,
        spot_bars=[
            spot_bar(ts, 20_000 + rng.randrange(-70, 70)) for ts in timestamps * 2
        ],
        futures_bars=[
            futures_bar(ts, 20_000 + rng.randrange(-9, 9)) for ts in timestamps * 2
        ],
        option_quotes=[
            quote(ts, side, 500 + (side == "CE") * levels[ts] + rng.uniform(0, 12))
            for ts in timestamps
            for side in ("CE", "PE") * 8
        ],
        vol_index=[
            {"ts": ts, "vix_close": rng.choice([-1, 0, 0.2, 3, 15, 30])}
            for ts in timestamps
        ],
    )
    outliers = parity.find_isolated_bars(read_markets(spark, data_dir))
    assert assert_matches_reference_sql(outliers, "export_isolated_bars", data_dir) > 30


def test_synthetic_delta_is_bit_exact_with_duplicate_call_quotes(spark, tmp_path):
    closes = [("CE", 80.3), ("CE", 12.8), ("PE", 96.1), ("PE", 40.1)]
    data_dir = write_tables(
        tmp_path,
        spot_bars=[spot_bar(at(0), 60_000), spot_bar(at(1), 60_300)],
        futures_bars=[futures_bar(at(0), 60_000), futures_bar(at(1), 60_071)],
        option_quotes=[quote(at(1), side, close) for side, close in closes],
    )
    spot, futures, quotes, _ = read_markets(spark, data_dir)
    synthetic_deltas = chain.compute_synthetic_delta(quotes)
    assert synthetic_deltas.first().delta_o == (80.3 - 40.1) - (80.3 - 96.1) < 56
    assert (
        deltas.classify_spikes(spot, futures, synthetic_deltas).first().verdict
        == "uncertain"
    )
    assert triangulate_delta(spark, data_dir).isEmpty()


@pytest.mark.parametrize(
    ("moves", "verdicts"),
    [
        ((60, 75, 45), ["real"]),
        ((60, 0, 15), ["bad_spot"]),
        ((60, 60, 0), ["uncertain"]),
        ((50, 0, 0), []),
    ],
)
def test_classifies_spikes_by_cross_market_confirmation(spark, moves, verdicts):
    spot, futures, calls = ([(at(0), 900), (at(5), 900 + move)] for move in moves)
    quotes = [quote(ts, "CE", close) for ts, close in calls]
    quotes += [quote(ts, "PE", 1) for ts, _ in calls]
    classified = deltas.classify_spikes(
        make_dataframe(spark, "spot_bars", [spot_bar(*bar) for bar in spot]),
        make_dataframe(spark, "futures_bars", [futures_bar(*bar) for bar in futures]),
        chain.compute_synthetic_delta(make_dataframe(spark, "option_quotes", quotes)),
    )
    assert [row.verdict for row in classified.collect()] == verdicts


def test_cross_expiry_pairing_is_opt_in(spark):
    records = [quote(at(0), "CE", 30), quote(at(0), "PE", 10, expiry=date(2026, 4, 2))]
    quotes = make_dataframe(spark, "option_quotes", records)
    assert chain.pair_calls_puts(quotes).isEmpty()
    assert chain.pair_calls_puts(quotes, match_expiry=False).first().synthetic == 20


def test_parity_model_can_use_cross_expiry_pairs(spark, tmp_path):
    markets = read_markets(spark, write_market_snapshot(tmp_path, 90, 0, 0))
    cross_expiry_quotes = markets.options.withColumn(
        "expiry", expr("expiry + IF(side = 'PE', 7, 0)")
    )
    markets = markets._replace(options=cross_expiry_quotes)
    assert parity.find_outlier_minutes(markets).isEmpty()
    assert (
        parity.find_outlier_minutes(markets, ParityModel(match_expiry=False))
        .first()
        .market
        == "spot"
    )


def test_sets_no_cross_market_bits_without_options(spark, tmp_path):
    markets = read_markets(spark, write_market_snapshot(tmp_path, 90, 0, 0))
    validated = validate_triangulation(
        markets._replace(options=markets.options.limit(0))
    )
    assert [bars.first().anomaly_code for bars in validated.values()] == [0, 0]


def test_exports_always_include_header_and_overwrite_previous_output(spark, tmp_path):
    def read_export(name):
        (file,) = list_data_files(tmp_path / "out" / name)
        return list(
            csv.reader((tmp_path / "out" / name / file).read_text().splitlines())
        )

    out_dir = str(tmp_path / "out")
    export_isolated_bars(
        spark, write_market_snapshot(tmp_path / "first", 0, 90, 0), out_dir
    )
    data_dir = write_market_snapshot(tmp_path / "second", 90, 0, 0)
    bars = export_isolated_bars(spark, data_dir, out_dir)
    options = export_isolated_options(spark, data_dir, out_dir)
    assert [line[0] for line in read_export("isolated_spot")] == ["market", "spot"]
    assert read_export("isolated_futures") == [bars.columns]
    assert read_export("isolated_options") == [options.columns]
