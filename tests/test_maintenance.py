"""Test table fingerprints, the bucketed store and the resumable daily load."""

from collections import Counter

from pyspark.sql.functions import expr, lit

from tests.compare import assert_same_rows, assert_same_table, physical_plan, run_sql
from tests.rows import at, column, list_data_files, make_dataframe, futures_bar
from tickwarden.definitions import get_result_sql
from tickwarden.operators import fingerprint
from tickwarden.operators.frames import with_trade_date
from tickwarden.plans.maintenance import stores
from tickwarden.plans.maintenance.daily_load import DailyLoad
from tickwarden.sources.tables import read_table
from tickwarden.storage.table import Table


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    base = [(1, None), (2, 3)]
    variants = {
        "base": base,
        "reordered": base[::-1],
        "shorter": base[:1],
        "repeated twice": base + base[:1] * 2,
        "the other repeated twice": base + base[1:] * 2,
        "null moved": [(None, 1), (2, 3)],
        "values swapped between rows": [(2, None), (1, 3)],
    }
    records = [(name, *row) for name, rows in variants.items() for row in rows]
    df = spark.createDataFrame(records, "name string, a int, b int")
    digests = {
        name: fingerprint.compute_table_fingerprint(
            df.filter(df.name == name).drop("name")
        ).first()[1]
        for name in variants
    }
    assert digests.pop("reordered") == digests["base"]
    assert len(set(digests.values())) == len(digests)


def test_rerun_is_idempotent(spark, dirty_dir, tmp_path):
    result_df = stores.table_fingerprint(spark, dirty_dir, str(tmp_path))
    expected = run_sql(
        f"""SELECT feed, ts::DATE AS trade_date, count(*) AS n_rows, true AS rerun_equal
            FROM ({get_result_sql("feed_rows")}) WHERE ts IS NOT NULL GROUP BY ALL""",
        dirty_dir,
    )
    assert_same_table(result_df.dropna().drop("fingerprint").toArrow(), expected)
    assert len(list_data_files(tmp_path)) == expected.num_rows


def test_bucketed_store_keeps_rows_and_prunes_by_symbol(spark, dirty_dir, tmp_path):
    summary_df = stores.bucket_option_store(spark, dirty_dir, str(tmp_path))
    expected = run_sql(
        """SELECT ts::DATE AS trade_date, symbol, count(*) AS n_rows,
               min(ts) AS first_ts, max(ts) AS last_ts
           FROM option_quotes WHERE ts IS NOT NULL GROUP BY ALL""",
        dirty_dir,
    )
    assert_same_table(summary_df.drop("bucket_no").toArrow(), expected)

    stored_df = Table(
        spark, f"{tmp_path}/bucketed_options", stores.BUCKETED_OPTIONS_LAYOUT
    ).read()
    bucket_df = stored_df.filter(
        stored_df.bucket_no == stores.symbol_bucket(lit("AAA"))
    )
    assert "PartitionFilters: [isnotnull(bucket_no" in physical_plan(bucket_df)
    raw_df = with_trade_date(read_table(spark, dirty_dir, "option_quotes")).filter(
        "symbol = 'AAA'"
    )
    assert_same_rows(bucket_df.filter("symbol = 'AAA'").drop("bucket_no"), raw_df)


def test_symbols_are_evenly_distributed_across_buckets(spark):
    buckets_df = spark.range(3_200).select(stores.symbol_bucket(expr("'INDEX_' || id")))
    sizes = Counter(bucket for (bucket,) in buckets_df.collect())
    assert sorted(sizes) == list(range(16))
    assert all(150 < size < 250 for size in sizes.values())


def test_resumed_load_rewrites_only_incomplete_day(spark, tmp_path):
    first_run = DailyLoad(spark, str(tmp_path), run=1)
    first_run.receive(
        make_dataframe(
            spark, "futures_bars", [futures_bar(at(0, day), 1) for day in range(3)]
        )
    )
    monday, tuesday, wednesday = first_run.pending_days()
    first_run.load([monday])
    committed_files = list_data_files(first_run.store.path)
    first_run.write_day(tuesday)

    second_run = DailyLoad(spark, str(tmp_path), run=2)
    assert second_run.pending_days() == [tuesday, wednesday]
    second_run.load(second_run.pending_days())
    assert second_run.pending_days() == []
    assert committed_files < list_data_files(second_run.store.path)
    assert column(second_run.store.read(), "loaded_in_run") == [1, 1, 2, 2, 2, 2]
