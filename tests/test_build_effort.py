"""Tests that build steps shuffle only the rows they need."""

from tests.effort import effort_of
from tests.quiet_market import N_QUOTES, make_clean_market_data
from tests.rows import at, column, make_dataframe, quote, spot_bar, write_tables
from tickwarden.functions.anomaly import Anomaly
from tickwarden.operators.parity import find_outlier_minutes
from tickwarden.operators.snapshots import validate_and_number
from tickwarden.operators.triangulation import apply_anomaly_bits
from tickwarden.sources.tables import read_markets


def test_skewed_symbol_does_not_reshuffle_other_symbols(spark, tiny_groups):
    sizes = {"BIG": tiny_groups + 1} | {f"S{i}": 20 for i in range(200)}
    snapshots = [
        (symbol, minute) for symbol, size in sizes.items() for minute in range(size)
    ]
    records = [
        quote(at(minute), "CE", 50, symbol=symbol) for symbol, minute in snapshots
    ]
    with effort_of(spark) as metrics:
        rows = validate_and_number(
            make_dataframe(spark, "option_quotes", records)
        ).collect()
    assert [
        (row.symbol, row.snapshot_id) for row in sorted(rows, key=lambda r: r.seq)
    ] == snapshots
    assert metrics.shuffled_rows < 2 * len(records)


def test_shuffles_quotes_only_for_minutes_with_price_mismatches(spark, tmp_path):
    tables = make_clean_market_data()
    tables["spot_bars"][7] = spot_bar(at(7), 20_500)
    markets = read_markets(spark, write_tables(tmp_path, **tables))
    with effort_of(spark) as metrics:
        assert find_outlier_minutes(markets).collect() == [("spot", "ABC", at(7))]
    assert metrics.shuffled_rows < N_QUOTES / 4


def test_apply_anomaly_bits_shuffles_only_anomalous_bars(spark):
    bit, n_bars = Anomaly.PARITY_SPOT, 1_000
    bars = make_dataframe(
        spark, "spot_bars", [spot_bar(at(minute), 100) for minute in range(n_bars)]
    )
    anomalies = bars.filter("minute(ts) = 0").selectExpr(
        "symbol", "ts", f"{bit.value} AS found_bits"
    )
    with effort_of(spark) as metrics:
        flagged = apply_anomaly_bits(
            bars.selectExpr("*", "0 AS anomaly_code"), anomalies, bit
        )
        flagged.collect()
    expected = [0 if at(minute).minute else bit.value for minute in range(n_bars)]
    assert column(flagged, "anomaly_code") == expected
    assert metrics.shuffled_rows < n_bars / 4
