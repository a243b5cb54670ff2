"""Test on synthetic files that a refresh matches a full rebuild and rewrites only affected data."""

import pytest

from tests.compare import assert_same_rows
from tests.rows import (
    at,
    list_data_files,
    futures_bar,
    quote,
    spot_bar,
    write_files,
    write_tables,
)
from tickwarden.api import MarketData
from tickwarden.plans.vendor import refresh
from tickwarden.plans.warehouse.build import SUMMARIZED_TABLES, rebuild
from tickwarden.sources.tables import read_markets
from tickwarden.storage.warehouse import Warehouse, WarehouseNotReady

SPOT_FILE = "spot/ABC/2026-03-31.csv"
OPTION_FILE = "options/ABC/2026-03-31_2026-03-26.csv"
DELIVERY = {
    SPOT_FILE: b"header\n2026-03-31 09:15:00,20150,20150,20150,20150,10\nremark\n",
    OPTION_FILE: b"header\n"
    + b"".join(
        b"2026-03-31 09:15:00,20000,%s,50,50,50,50,10,100,0.2\n" % side
        for side in (b"CE", b"PE", b"xx")
    ),
}


def write_test_tables(output_dir, corrected):
    """Write ten days of flat prices for two symbols, with or without the day-nine corrections."""
    bar_keys = [
        (symbol, at(minute, day))
        for symbol in ("ABC", "XYZ")
        for day in range(10)
        for minute in (0, 5)
    ]

    def make_source_fields(feed, symbol, ts, suffix=""):
        return {
            "symbol": symbol,
            "source_file": f"{feed}/{symbol}/{ts.date()}{suffix}.csv",
        }

    futures = [
        futures_bar(ts, 20_000, **make_source_fields("futures", symbol, ts))
        for symbol, ts in bar_keys
    ]
    closes = dict.fromkeys(bar_keys, 20_000)
    if corrected:
        closes["ABC", at(0, 8)] = 20_150
        del closes["ABC", at(5, 8)]
    else:
        closes["ABC", at(5, 8)] = 30_000
    return write_tables(
        output_dir,
        spot_bars=[
            spot_bar(ts, px, **make_source_fields("spot", symbol, ts))
            for (symbol, ts), px in closes.items()
        ],
        futures_bars=futures,
        option_quotes=[
            quote(
                ts, side, 50, **make_source_fields("options", symbol, ts, "_2026-03-26")
            )
            for symbol, ts in closes
            for side in ("CE", "PE")
        ],
        vol_index=[{"ts": ts, "vix_close": 15.0} for _, ts in bar_keys[:20]],
    )


def test_interrupted_refresh_completes_on_retry_and_matches_rebuild(
    spark, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("made-up failure")

    def list_partition_files():
        return {
            file for file in list_data_files(warehouse.root) if "trade_date=" in file
        }

    warehouse, expected = (
        Warehouse(spark, str(tmp_path / name)) for name in ("live", "built")
    )
    history_dir = write_test_tables(tmp_path / "old", False)
    source_dir = write_files(tmp_path / "in", DELIVERY)
    rebuild(warehouse, history_dir)
    with pytest.raises(WarehouseNotReady, match="refreshable"):
        refresh.refresh_folder(spark, source_dir, warehouse.root)
    refresh.make_refreshable(warehouse, read_markets(spark, history_dir))
    files_before = list_partition_files()

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(refresh, "write_report", fail)
        refresh.refresh_folder(spark, source_dir, warehouse.root)
    with pytest.raises(WarehouseNotReady):
        MarketData(spark, warehouse.root)
    refresh.refresh_folder(spark, source_dir, warehouse.root)

    rebuild(expected, write_test_tables(tmp_path / "new", True))
    anomalies = expected["anomaly_report"].read().collect()
    assert {anomaly.anomaly_bit for anomaly in anomalies} == {4, 256, 2048}
    for name in SUMMARIZED_TABLES:
        assert_same_rows(
            warehouse[name].read().drop("seq"), expected[name].read().drop("seq")
        )
    assert [row.side for row in warehouse["quarantine_options"].read().collect()] == [
        "xx"
    ]
    assert [
        row.line_text for row in warehouse["quarantine_lines"].read().collect()
    ] == ["remark"]
    rewritten_dates = {
        file.partition("trade_date=")[2][:10]
        for file in files_before ^ list_partition_files()
    }
    assert rewritten_dates == {"2026-03-31", "2026-04-01"}

    files_after = list_data_files(warehouse.root)
    refresh.refresh_folder(spark, source_dir, warehouse.root)
    assert list_data_files(warehouse.root) == files_after
    assert spark.table("v_spot").count() == 39


def test_spot_correction_does_not_revalidate_option_quotes(
    spark, tmp_path, monkeypatch
):
    def count_and_validate(quotes_df, validate=refresh.validate_and_number):
        revalidated_counts.append(quotes_df.count())
        return validate(quotes_df)

    revalidated_counts = []
    warehouse = Warehouse(spark, str(tmp_path / "live"))
    history_dir = write_test_tables(tmp_path / "old", False)
    rebuild(warehouse, history_dir)
    refresh.make_refreshable(warehouse, read_markets(spark, history_dir))
    monkeypatch.setattr(refresh, "validate_and_number", count_and_validate)
    source_dir = write_files(tmp_path / "in", {SPOT_FILE: DELIVERY[SPOT_FILE]})
    refresh.refresh_folder(spark, source_dir, warehouse.root)
    assert [spark.table(view).count() for view in ("v_spot", "v_options")] == [39, 80]
    assert sum(revalidated_counts) == 0
