"""Test table storage, staging and concurrent execution."""

import time
from dataclasses import replace
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.rows import at, list_data_files, make_dataframe, spot_bar
from tickwarden.concurrency import run_concurrently
from tickwarden.operators.frames import with_trade_date
from tickwarden.storage.scratch import (
    shared_root,
    stage,
    stage_result,
    temporary_stages,
)
from tickwarden.storage.table import TableSpec, Table
from tickwarden.storage.warehouse import Warehouse

COUNTERS_LAYOUT = TableSpec({"id": "bigint", "day": "int"}, ("day",), ("id",))


@pytest.fixture
def table(spark, tmp_path):
    counters = Table(spark, str(tmp_path / "counters"), COUNTERS_LAYOUT)
    counters.overwrite(spark.range(6).selectExpr("id", "id % 3 AS day"))
    return counters


def ids(df):
    return sorted(row.id for row in df.collect())


def test_missing_table_reads_as_empty(spark, tmp_path):
    empty_df = Table(spark, str(tmp_path / "missing"), COUNTERS_LAYOUT).read()
    assert empty_df.isEmpty() and empty_df.dtypes == list(
        COUNTERS_LAYOUT.schema.items()
    )


def test_revise_overwrites_or_clears_only_target_partitions(table):
    untouched_files = list_data_files(f"{table.path}/day=2")
    revised_df = table.read().filter("day != 1").selectExpr("id + 100 AS id", "day")
    table.revise(revised_df, ["day=0", "day=1"])
    assert ids(table.read()) == [2, 5, 100, 103]
    assert ids(table.read_folders(["day=2", "day=9"])) == [2, 5]
    assert list_data_files(f"{table.path}/day=2") == untouched_files


def test_recover_completes_interrupted_partition_overwrite(table, monkeypatch):
    original_overwrite = Table.overwrite_folders

    def fail_after_partial_write(self, df):
        original_overwrite(self, df.filter("id = 100"))
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "overwrite_folders", fail_after_partial_write)
        table.revise(
            table.read().selectExpr("id + 100 AS id", "day"), ["day=0", "day=1"]
        )
    assert ids(table.read()) == [1, 2, 4, 5, 100]
    table.recover()
    assert ids(table.read()) == [2, 5, 100, 101, 103, 104]


def test_replace_rows_skips_unchanged_partitions(spark, table):
    files_before = list_data_files(table.path)
    replacement_df = spark.createDataFrame([(0, 0), (3, 0), (9, 1)], "id long, day int")
    table.replace_rows(table.read().filter("id IN (0, 1, 3)"), replacement_df)
    assert ids(table.read()) == [0, 2, 3, 4, 5, 9]
    assert {
        file.split("/")[0] for file in files_before ^ list_data_files(table.path)
    } == {"day=1"}


def test_replace_rows_supports_unpartitioned_table(spark, tmp_path):
    unpartitioned_table = Table(
        spark, str(tmp_path / "flat"), TableSpec({"id": "bigint"})
    )
    for df in (spark.range(3), spark.range(2, 5), spark.range(0)):
        unpartitioned_table.replace_rows(unpartitioned_table.read(), df)
        assert ids(unpartitioned_table.read()) == ids(df)


def test_row_groups_in_large_partition_are_clustered_by_symbol(spark, tmp_path):
    bars = [spot_bar(at(i % 300), 1, symbol=f"S{i * 7 % 50:02}") for i in range(4_000)]
    spot = Warehouse(spark, str(tmp_path))["spot"]
    spot = replace(spot, layout=replace(spot.layout, group_rows=200))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spot.overwrite(
            with_trade_date(make_dataframe(spark, "spot_bars", bars)).selectExpr(
                "*", "0 AS anomaly_code"
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    footers = [
        pq.read_metadata(Path(spot.path, file)) for file in list_data_files(spot.path)
    ]
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    symbol_ranges = sorted(
        (group.column(1).statistics.min, group.column(1).statistics.max)
        for group in row_groups
    )
    assert len(row_groups) > len(footers) > 1
    assert all(
        prev_max <= next_min for (_, prev_max), (next_min, _) in pairwise(symbol_ranges)
    )


def test_temporary_stages_use_shared_root_and_are_deleted_on_exit(spark):
    outer_df = stage(spark.range(3))
    with temporary_stages(spark):
        (temp_df,) = run_concurrently(spark, lambda: stage(outer_df))
        file = Path(urlparse(temp_df.inputFiles()[0]).path)
        assert file.is_relative_to(urlparse(shared_root(spark)).path) and file.exists()
    assert not file.exists()
    assert ids(outer_df) == [0, 1, 2]


def test_stage_result_keeps_output_and_deletes_intermediates(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(stage(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    assert ids(stage_result(spark, compute)) == [1, 2]
    assert not Path(urlparse(intermediate_dfs[0].inputFiles()[0]).path).exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert shared_root(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    completed_steps = []

    def run_slow_step():
        time.sleep(0.2)
        completed_steps.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_step)
    assert completed_steps == ["slow"]
