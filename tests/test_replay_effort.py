"""Test that stream replay never loads a large fraction of a table into a single task's memory."""

import pyarrow.parquet as pq

from tests.effort import effort_of
from tests.quiet_market import N_QUOTES, make_clean_market_data
from tests.rows import at, quote, write_tables
from tickwarden.streaming.chain import OptionIngest, stream_latest_chain
from tickwarden.streaming.replay import replay


def test_replay_batches_are_written_without_sorting(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **make_clean_market_data())
    # Micro-batches run in the stream's own job group, so only input preparation is measured.
    with effort_of(spark) as metrics:
        result_df = replay(
            OptionIngest(spark, str(tmp_path / "job")), data_dir, "option_quotes"
        )
    assert sum(row.n_stored for row in result_df.collect()) == N_QUOTES
    assert metrics.writing_memory == 0


def test_large_replay_batch_is_splittable_across_tasks(spark, tmp_path):
    n_quotes = 240_000
    quotes = [quote(at(i / 1_000), "CE", i) for i in range(n_quotes)]
    data_dir = write_tables(tmp_path / "in", option_quotes=quotes)
    latest_df = stream_latest_chain(spark, data_dir, str(tmp_path / "job"))
    assert [row.close_px for row in latest_df.collect()] == [n_quotes - 1]
    footers = map(pq.read_metadata, (tmp_path / "job" / "inbox").rglob("*.parquet"))
    row_group_sizes = [
        footer.row_group(n).num_rows
        for footer in footers
        for n in range(footer.num_row_groups)
    ]
    assert sum(row_group_sizes) == n_quotes
    assert max(row_group_sizes) <= 65_536
