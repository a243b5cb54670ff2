"""Test the compacted and bucketed option stores."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_reference_sql
from tests.rows import (
    at,
    column,
    list_data_files,
    make_dataframe,
    quote,
    spot_bar,
    write_tables,
)
from tickwarden.operators.frames import with_trade_date
from tickwarden.plans.maintenance import compaction
from tickwarden.plans.maintenance.stores import store_bucketed
from tickwarden.plans.warehouse.sections import ChainStore
from tickwarden.sources.tables import read_table
from tickwarden.storage.table import Table
from tickwarden.storage.warehouse import Warehouse, WarehouseNotReady


def test_compaction_of_sample_data(spark, sample_dir):
    row_groups_df = compaction.compact_option_store(spark, sample_dir).filter(
        "file_no = 0"
    )
    assert assert_matches_reference_sql(
        row_groups_df.drop("file_no"), "compacted_row_groups", sample_dir
    )


def test_compaction_of_skewed_partitions(spark, dirty_dir, tiny_groups):
    row_groups_df = compaction.compact_option_store(spark, dirty_dir).drop("file_no")
    assert assert_matches_reference_sql(
        row_groups_df, "compacted_row_groups", dirty_dir
    )


def test_compaction_of_empty_input(spark, tmp_path):
    assert (
        compaction.compact_option_store(spark, write_tables(tmp_path)).collect() == []
    )


def test_interrupted_compaction_of_large_partition_completes_on_retry(
    spark, tmp_path, monkeypatch
):
    def fail_after_partial_write(self, df):
        original_overwrite(self, df.limit(1))
        raise OSError("made-up failure")

    rng = random.Random(0)
    original_overwrite = Table.overwrite_folders
    quotes = [
        quote(at(rng.randrange(100)), "CE", 1, symbol=rng.choice("aZé"))
        for _ in range(9_000)
    ]
    data_dir = write_tables(tmp_path / "raw", option_quotes=quotes)
    store = Table(spark, str(tmp_path / "store"), compaction.HOURLY_OPTIONS_LAYOUT)
    store.overwrite(with_trade_date(read_table(spark, data_dir, "option_quotes")))
    hourly_files = list_data_files(store.path)
    assert len(hourly_files) == 2

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "overwrite_folders", fail_after_partial_write)
        compaction.compact_store(spark, store.path)
    compaction.compact_store(spark, store.path, file_bytes=1)

    row_groups_df = compaction.list_row_groups(spark, store.path)
    assert_matches_reference_sql(
        row_groups_df.drop("file_no"), "compacted_row_groups", data_dir
    )
    assert column(row_groups_df, "file_no", "group_no") == [0, 1, 2, 3, 4]
    assert not hourly_files & list_data_files(store.path)
    symbol_chunk = (
        pq.read_metadata(Path(store.path, min(list_data_files(store.path))))
        .row_group(0)
        .column(1)
    )
    assert symbol_chunk.compression == "ZSTD" and symbol_chunk.statistics.has_min_max


def test_section_and_range_queries_prune_partitions(spark, tmp_path):
    def get_scanned_partitions(df):
        files = [file for file in df.inputFiles() if "bucketed_options" in file]
        return {tuple(file.split("/")[-3:-1]) for file in files}

    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(WarehouseNotReady):
        ChainStore(spark, warehouse.root)
    quotes = [
        quote(at(0, day), "CE", 5, symbol=symbol)
        for day in range(4)
        for symbol in "ABCDEF"
    ]
    store_bucketed(warehouse, make_dataframe(spark, "option_quotes", quotes))
    bars_df = with_trade_date(
        make_dataframe(
            spark,
            "spot_bars",
            [spot_bar(at(0, 1), 7, symbol=symbol) for symbol in "AZ"],
        )
    )
    warehouse["spot"].overwrite(bars_df.selectExpr("*", "0 AS anomaly_code"))
    request = {"request_id": 1, "symbol": "A", "req_ts": at(0, 1), "end_ts": at(-60, 2)}
    store = ChainStore(spark, warehouse.root)
    requests_df = make_dataframe(spark, "access_requests", [request])

    section_df = store.sections(requests_df)
    assert column(section_df, "spot_close", "symbol") == [
        7,
        None,
        None,
        None,
        None,
        None,
        7,
    ]
    assert column(section_df, "close_px", "symbol") == [5] * 6 + [None]
    assert {day for day, _ in get_scanned_partitions(section_df)} == {
        "trade_date=2026-03-24"
    }
    assert column(store.ranges(requests_df), "ts") == [at(0, 1), at(0, 2)]
    assert len(get_scanned_partitions(store.ranges(requests_df))) == 2
