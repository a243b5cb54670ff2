"""Tests that corrections are idempotent and rewrite only the affected data."""

import pytest

from tests.compare import assert_same_table
from tests.rows import (
    at,
    column,
    list_data_files,
    make_delivery_records,
    make_dataframe,
    quote,
    spot_bar,
)
from tickwarden.plans.vendor import option_corrections, spot_reload
from tickwarden.sources.csv_formats import OPTIONS_CSV, SPOT_CSV, parse_lines
from tickwarden.storage.table import Table


def spot_file_path(symbol, day):
    return f"spot/{symbol}/{at(0, day).date()}.csv"


@pytest.fixture
def store(spark, tmp_path):
    """Create a spot table with one ABC bar on each of four days and one XYZ bar on the second."""
    symbol_days = [("ABC", 0), ("ABC", 1), ("ABC", 2), ("ABC", 3), ("XYZ", 1)]
    bars = [
        spot_bar(
            at(0, day), 100, symbol=symbol, source_file=spot_file_path(symbol, day)
        )
        for symbol, day in symbol_days
    ]
    table = Table(spark, str(tmp_path / "spot"), spot_reload.RELOADABLE_SPOT_LAYOUT)
    spot_reload.store_history(table, make_dataframe(spark, "spot_bars", bars))
    return table


def reload_file(store, day, csv_lines):
    """Reload one ABC file and return the day of month of each changed partition."""
    files_before = list_data_files(store.path)
    lines = make_dataframe(
        store.spark,
        "vendor_lines",
        make_delivery_records(spot_file_path("ABC", day), csv_lines),
    )
    spot_reload.replace_files(
        store, lines.select("file_path"), parse_lines(lines, SPOT_CSV)
    )
    return {
        int(file.split("/")[0][-2:])
        for file in files_before ^ list_data_files(store.path)
    }


def test_reload_rewrites_only_target_and_next_day_partitions(store):
    corrected = [
        "2026-03-24 09:15:00,100,100,100,100,1",
        "2026-03-25 09:15:00,100,100,100,100,1",
    ]
    assert reload_file(store, 1, corrected) == {24, 25}
    assert column(store.read().filter("symbol = 'ABC'"), "anomaly_code", "ts") == [
        0,
        0,
        2,
        2,
        0,
    ]
    assert store.read().filter("symbol = 'XYZ'").count() == 1
    assert reload_file(store, 1, corrected) == set()


def test_reloading_empty_file_deletes_its_rows(store):
    assert reload_file(store, 3, []) == {26}
    assert store.read().count() == 4


def test_option_corrections_upsert_idempotently(spark, tmp_path):
    chain = Table(spark, str(tmp_path / "chain"), option_corrections.CHAIN_LAYOUT)
    history = [quote(ts, "CE", 5) for ts in (at(0), at(5), at(10), at(0, day=1))]
    option_corrections.store_history(
        chain, make_dataframe(spark, "option_quotes", history)
    )
    unaffected_files = list_data_files(f"{chain.path}/trade_date=2026-03-24")
    csv_lines = [
        "2026-03-23 09:15:00,20000,CE,5,5,5,5,10,100,0.2",
        "2026-03-23 09:20:00,20000,CE,5,5,5,6,10,100,0.2",
        "2026-03-23 09:20:00,20000,CE,5,5,5,,10,100,0.2",
        "2026-03-23 09:30:00,20000,CE,,,,,,,",
    ]
    lines = make_dataframe(
        spark,
        "vendor_lines",
        make_delivery_records("options/ABC/2026-03-23_2026-03-26.csv", csv_lines),
    )

    option_corrections.merge_corrections(chain, parse_lines(lines, OPTIONS_CSV))
    outcomes = ["unchanged", "updated", "kept", "inserted", "kept"]
    assert column(chain.read(), "outcome", "ts") == outcomes
    assert column(chain.read(), "close_px", "ts") == [5, None, 5, None, 5]
    assert list_data_files(f"{chain.path}/trade_date=2026-03-24") == unaffected_files

    merged_once = chain.read().drop("outcome").toArrow()
    option_corrections.merge_corrections(chain, parse_lines(lines, OPTIONS_CSV))
    assert_same_table(chain.read().drop("outcome").toArrow(), merged_once)


def test_reload_validates_only_nearby_days(spark, tmp_path, monkeypatch):
    bars = [
        spot_bar(at(0, day), 100, source_file=spot_file_path("ABC", day))
        for day in range(40)
    ]
    store = Table(spark, str(tmp_path / "spot"), spot_reload.RELOADABLE_SPOT_LAYOUT)
    spot_reload.store_history(store, make_dataframe(spark, "spot_bars", bars))
    validated_timestamps = []
    original_validate = spot_reload.validate_spot

    def validate_spy(df, **options):
        validated_timestamps.extend(column(df, "ts", "ts"))
        return original_validate(df, **options)

    monkeypatch.setattr(spot_reload, "validate_spot", validate_spy)
    assert reload_file(store, 20, ["2026-04-12 09:15:00,130,130,130,130,1"]) == {12}
    assert validated_timestamps == [at(0, day) for day in range(16, 25)]
    assert column(store.read(), "anomaly_code", "ts") == [0] * 20 + [16384] + [0] * 19
