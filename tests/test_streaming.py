"""Test that streaming jobs are independent of batch boundaries and idempotent on batch retries."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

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
from tickwarden.sources.tables import read_markets, read_table, read_tables
from tickwarden.storage.table import TableSpec, Table
from tickwarden.streaming.alerts import LateBarDetector, StalePriceDetector
from tickwarden.streaming.chain import LatestChain, OptionIngest
from tickwarden.streaming.job import COMPACTION_MIN_FILES, VersionedTable
from tickwarden.streaming.replay import assign_batch_number, replay
from tickwarden.streaming.spot import LiveResample, SpotValidation
from tickwarden.streaming.triangulation import LiveTriangulation

STREAMS = {
    "stream_ingest_options": (OptionIngest, ["option_quotes"]),
    "stream_latest_chain": (LatestChain, ["option_quotes"]),
    "stream_validate_spot": (SpotValidation, ["spot_bars"]),
    "stream_resample_5min": (LiveResample, ["spot_bars"]),
    "stream_late_bars": (LateBarDetector, ["spot_bars", "futures_bars"]),
    "stream_stale_alerts": (StalePriceDetector, ["futures_bars"]),
}


@pytest.mark.parametrize("name", STREAMS)
def test_reprocessing_batch_is_idempotent(spark, dirty_dir, tmp_path, name):
    job_type, tables = STREAMS[name]
    job = job_type(spark, str(tmp_path))
    feed_dfs = read_tables(spark, dirty_dir, *tables)
    batch_cols = [assign_batch_number(df, 2) for df in feed_dfs]
    for batch_id in (0, 1, 1):
        batch_dfs = [
            df.filter(batch_col == batch_id)
            for df, batch_col in zip(feed_dfs, batch_cols, strict=True)
        ]
        job.process(job.combine(*batch_dfs), batch_id)
    assert_matches_reference_sql(job.result(), name, dirty_dir)


@pytest.mark.parametrize("name", ["stream_latest_chain", "stream_resample_5min"])
def test_result_is_independent_of_batch_order(spark, dirty_dir, tmp_path, name):
    job_type, (table,) = STREAMS[name]
    job = job_type(spark, str(tmp_path))
    df = read_table(spark, dirty_dir, table)
    job.process(df.filter("seq % 2 = 0"), 0)
    job.process(df.filter("seq % 2 != 0"), 1)
    assert_matches_reference_sql(job.result(), name, dirty_dir)


def test_recovers_from_crash_between_write_and_commit(spark, dirty_dir, tmp_path):
    class CrashingResample(LiveResample):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            if batch_id == 1:
                raise OSError("made-up failure")

    with pytest.raises(StreamingQueryException):
        replay(CrashingResample(spark, str(tmp_path)), dirty_dir, "spot_bars")
    result_df = replay(LiveResample(spark, str(tmp_path)), dirty_dir, "spot_bars")
    assert_matches_reference_sql(result_df, "stream_resample_5min", dirty_dir)


def test_latest_bar_is_revalidated_when_next_bar_arrives(spark, tmp_path):
    bars = [(at(0), 100), (at(1), 130), (at(0, day=1), 100), (at(0), 100)]
    data_dir = write_tables(
        tmp_path / "raw", spot_bars=[spot_bar(*bar) for bar in bars]
    )
    job = SpotValidation(spark, str(tmp_path))
    df = read_table(spark, data_dir, "spot_bars")
    codes = []
    for batch_id, batch_filter in enumerate(["seq < 2", "seq = 2", "seq = 3"]):
        job.process(df.filter(batch_filter), batch_id)
        codes.append(
            [bar.anomaly_code for bar in job.result().orderBy("seq").collect()]
        )
    assert codes == [[0, 16], [0, 16384, 0], [2, 16384, 0, 1 + 2]]
    assert_matches_reference_sql(job.result(), "validate_spot", data_dir)


def test_stale_price_run_across_batches_and_days_alerts_once(spark, tmp_path):
    timestamps = [*map(at, range(4)), at(0, day=1), *map(at, range(4, 14))]
    data_dir = write_tables(
        tmp_path / "raw", futures_bars=[futures_bar(ts, 100) for ts in timestamps]
    )
    alerts_df = replay(
        StalePriceDetector(spark, str(tmp_path)), data_dir, "futures_bars", batches=5
    )
    assert alerts_df.collect() == [(6, "ABC", at(5), at(1), 100)]


def test_triangulation_waits_for_all_feeds_and_alerts_once(spark, dirty_dir, tmp_path):
    job = LiveTriangulation(spark, str(tmp_path))
    markets = read_markets(spark, dirty_dir)
    combined_df = job.combine(*markets)
    is_late = "(feed = 'vix' AND seq % 2 = 0) OR (feed = 'options' AND seq % 5 = 0)"
    job.process(combined_df.filter(f"NOT ({is_late})"), 0)
    for _ in range(2):
        job.process(combined_df.filter(is_late), 1)
    assert_matches_reference_sql(job.result(), "stream_triangulation", dirty_dir)


def test_replay_rejects_changed_source_table(spark, tmp_path):
    def replay_quotes(n_quotes):
        quotes = [quote(at(minute), "CE", 5) for minute in range(n_quotes)]
        data_dir = write_tables(tmp_path / f"raw{n_quotes}", option_quotes=quotes)
        return replay(
            OptionIngest(spark, str(tmp_path)), data_dir, "option_quotes", batches=1
        )

    assert [replay_quotes(6).first().n_stored for _ in range(2)] == [6, 6]
    with pytest.raises(ValueError, match="another option_quotes"):
        replay_quotes(12)


@pytest.mark.parametrize(
    ("job_type", "table", "stored", "n_written"),
    [
        (SpotValidation, "spot_bars", "spot", 2),
        (LiveResample, "spot_bars", "bars", 1),
        (LatestChain, "option_quotes", "contracts", 1),
    ],
)
def test_batch_writes_only_changed_rows(
    spark, tmp_path, job_type, table, stored, n_written
):
    df = make_dataframe(
        spark,
        table,
        [quote(at(minute), "CE", 100, strike=minute) for minute in range(300)],
    )
    job = job_type(spark, str(tmp_path))
    job.process(df.filter("seq < 299"), 0)
    files_before = list_data_files(tmp_path / stored)
    job.process(df.filter("seq = 299"), 1)
    (new_file,) = files_before ^ list_data_files(tmp_path / stored)
    assert pq.read_metadata(tmp_path / stored / new_file).num_rows == n_written


def test_versioned_table_auto_compacts(spark, tmp_path):
    layout = TableSpec({"id": "bigint", "version": "int", "day": "int"}, ("day",))
    table = VersionedTable(Table(spark, str(tmp_path), layout), ["id"], ["version"])
    for version in range(COMPACTION_MIN_FILES):
        table.upsert(
            spark.range(2).selectExpr("id", f"{version} AS version", "0 AS day"),
            ["day=0"],
        )
    assert len(list_data_files(tmp_path)) == 1
    assert sorted(table.read().collect()) == [
        (key, COMPACTION_MIN_FILES - 1, 0) for key in (0, 1)
    ]
