"""Tests for warehouse build output and the market data API."""

import time
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_reference_sql, assert_same_rows, physical_plan
from tests.rows import (
    at,
    column,
    list_data_files,
    make_dataframe,
    futures_bar,
    quote,
    spot_bar,
    write_tables,
)
from tickwarden.api import MarketData
from tickwarden.operators.frames import filter_flagged
from tickwarden.plans.warehouse import steps
from tickwarden.plans.warehouse.build import rebuild_warehouse
from tickwarden.sources.tables import FEED_TABLES, read_table
from tickwarden.storage.warehouse import MAIN_TABLES, Warehouse, WarehouseNotReady

SOURCES = {**FEED_TABLES, "vix": "vol_index", "fii_dii": "investor_flows"}


@pytest.fixture(scope="module")
def warehouse(spark, dirty_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    rebuild_warehouse(spark, dirty_dir, root)
    return Warehouse(spark, root)


@pytest.fixture(scope="module")
def clean_dir(tmp_path_factory):
    """Write two clean 45-minute sessions, with option snapshots at minutes 0 and 5 of the first."""
    timestamps = [at(minute, day) for day in (0, 1) for minute in range(45)]
    return write_tables(
        tmp_path_factory.mktemp("clean"),
        spot_bars=[spot_bar(ts, 20_000 + i) for i, ts in enumerate(timestamps)],
        futures_bars=[futures_bar(ts, 20_010 + i) for i, ts in enumerate(timestamps)],
        option_quotes=[
            quote(at(minute), side, 50) for minute in (0, 5) for side in ("CE", "PE")
        ],
        vol_index=[{"ts": ts, "vix_close": 15.0} for ts in timestamps],
    )


@pytest.fixture(scope="module")
def market_data(spark, clean_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("served"))
    rebuild_warehouse(spark, clean_dir, root)
    return MarketData(spark, root)


@pytest.mark.parametrize("name", MAIN_TABLES)
def test_every_row_is_stored_or_quarantined(spark, dirty_dir, warehouse, name):
    stored_df = warehouse[name].read().select("seq").distinct()
    quarantined_df = warehouse[f"quarantine_{name}"].read().select("seq")
    assert not quarantined_df.isEmpty()
    raw_df = read_table(spark, dirty_dir, SOURCES[name])
    assert_same_rows(stored_df.union(quarantined_df), raw_df.select("seq"))


@pytest.mark.parametrize(
    ("name", "folders", "order"),
    [
        ("spot", ["trade_date"], ["symbol", "ts"]),
        ("futures", ["contract_type", "trade_date"], ["symbol", "ts"]),
        ("options", ["trade_date", "expiry_str"], ["symbol", "side", "ts", "strike"]),
        (
            "anomaly_options",
            ["trade_date", "expiry_str"],
            ["symbol", "side", "ts", "strike"],
        ),
        ("deleted_futures", ["leg", "trade_date"], ["symbol", "ts"]),
        ("vix", ["trade_date"], ["ts"]),
        ("fii_dii", [], ["trade_date"]),
    ],
)
def test_files_are_partitioned_sorted_and_compressed(warehouse, name, folders, order):
    files = [Path(file) for file in list_data_files(warehouse[name].path)]
    assert len({file.parent for file in files}) == len(files) > 0
    for file in files:
        assert [part.split("=")[0] for part in file.parent.parts] == folders
        parquet_file = pq.ParquetFile(warehouse[name].path / file)
        assert parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"
        sort_keys = parquet_file.read(order)
        assert sort_keys.equals(
            sort_keys.sort_by([(key, "ascending") for key in order])
        )


@pytest.mark.parametrize("market", FEED_TABLES)
def test_anomaly_tables_match_flagged_rows(warehouse, market):
    assert_same_rows(
        warehouse[f"anomaly_{market}"].read(), filter_flagged(warehouse[market].read())
    )


def test_run_fault_counts_match_anomaly_report(warehouse):
    report_counts = warehouse["anomaly_report"].read().groupBy("source_table").count()
    runs = warehouse["runs"].read().filter("elapsed_seconds > 0")
    assert_same_rows(
        runs.selectExpr("source_table", "n_faults AS count"), report_counts
    )


def test_runs_are_appended_with_zero_counts_for_clean_markets(spark, tmp_path):
    history_warehouse = Warehouse(spark, str(tmp_path))
    counts = spark.sql(
        "SELECT 'spot' source_table, 9 n_rows, 2 n_flagged, 3 n_faults, 1 n_repaired"
    )
    for job in ("first", "second"):
        steps.record_run(
            history_warehouse, job, time.monotonic(), steps.collect_run_totals(counts)
        )
    assert sorted(
        history_warehouse["runs"]
        .read()
        .select("job", "source_table", "n_faults")
        .collect()
    ) == [
        (job, market, n_faults)
        for job in ("first", "second")
        for market, n_faults in (("futures", 0), ("options", 0), ("spot", 3))
    ]


def test_views_are_queryable_with_sql(spark, warehouse):
    warehouse.open_views()
    for name in MAIN_TABLES:
        assert (
            spark.sql(f"SELECT * FROM v_{name}").count()
            == warehouse[name].read().count()
        )


def test_failed_build_is_not_served_and_rebuild_removes_stale_files(
    spark, dirty_dir, clean_dir, tmp_path, monkeypatch, caplog
):
    def fail(*_, **__):
        raise OSError("made-up failure")

    root = str(tmp_path)
    with pytest.raises(WarehouseNotReady, match="no warehouse"):
        MarketData(spark, root)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(steps, "store_audit", fail)
        rebuild_warehouse(spark, dirty_dir, root)
    assert "failed" in caplog.text
    with pytest.raises(WarehouseNotReady, match="did not finish"):
        MarketData(spark, root)

    stale_files = list_data_files(root)
    summary = rebuild_warehouse(spark, clean_dir, root)
    assert stale_files and not stale_files & list_data_files(root)
    assert_matches_reference_sql(summary, "rebuild_warehouse", clean_dir)
    report = spark.read.parquet(Warehouse(spark, root)["anomaly_report"].path)
    assert report.isEmpty() and "anomaly_type" in report.columns


def test_price_lookup(market_data):
    (price,) = market_data.get_price("ABC", at(3)).collect()
    assert (price.spot_close, price.fut_near_close, price.fut_mid_close) == (
        20_003,
        20_013,
        20_013,
    )
    assert market_data.get_price("ABC", at(-10)).isEmpty()
    assert market_data.get_price("abc", at(3)).isEmpty()


@pytest.mark.parametrize(
    ("asked", "snapshot"), [(0, 0), (2, 0), (5, 5), (10, 5), (10.1, None)]
)
def test_chain_lookup_returns_latest_snapshot_within_five_minutes(
    market_data, asked, snapshot
):
    timestamps = [row.ts for row in market_data.get_signals("ABC", at(asked)).collect()]
    assert timestamps == ([] if snapshot is None else [at(snapshot)] * 2)


def test_lookback_is_half_open_and_newest_first(market_data):
    rows = market_data.get_features("ABC", at(40)).collect()
    assert [row.ts for row in rows] == [at(minute) for minute in range(40, 10, -1)]
    assert rows[0].ret == pytest.approx(1 / 20_039) and rows[-1].ret is None
    assert market_data.get_features("ABC", at(2, day=1)).count() == 3


def test_batch_preserves_duplicate_and_unmatched_requests(market_data):
    features_df = market_data.get_features_batch(
        "ABC", [datetime(2030, 1, 1), at(1), at(0), at(1)]
    )
    assert [row.spot_close for row in features_df.collect()] == [
        20_000,
        20_001,
        20_001,
        None,
    ]
    assert market_data.get_features_batch("ABC", []).isEmpty()


def test_cross_section(market_data):
    rows = market_data.get_cross_section(at(5)).collect()
    assert sorted((row.side, row.spot_close) for row in rows) == [
        ("CE", 20_005),
        ("PE", 20_005),
    ]
    (spot_only_row,) = market_data.get_cross_section(at(6)).collect()
    assert (spot_only_row.side, spot_only_row.spot_close) == (None, 20_006)


def test_range_lookup(market_data):
    assert market_data.get_range("ABC", date(2020, 1, 1), date(2030, 1, 1)).count() == 4
    assert market_data.get_range("ABC", date(2026, 3, 24), date(2026, 3, 23)).isEmpty()


def test_bulk_range_lookup(spark, market_data):
    ranges = [(at(99), at(0)), (at(0, day=1), at(0, day=9)), (None, at(0))]
    records = [
        {"request_id": i, "req_ts": start, "end_ts": end}
        for i, (start, end) in enumerate(ranges)
    ]
    requests = make_dataframe(spark, "access_requests", records)
    assert column(market_data.answer("get_range", requests), "request_id") == [0] * 4
    assert market_data.answer("get_range", requests.limit(0)).isEmpty()


def test_lookup_prunes_partitions_and_pushes_down_symbol_filter(market_data):
    plan = physical_plan(market_data.get_features("ABC", at(40))).splitlines()
    assert any("PartitionFilters" in line and "2026-03-23" in line for line in plan)
    assert any(
        "PushedFilters" in line and "EqualTo(symbol,ABC)" in line for line in plan
    )
