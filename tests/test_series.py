"""Test that splitting a skewed key into blocks gives the same result as a single window per key."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, zeroifnull

from tests.compare import assert_same_rows, physical_plan
from tests.rows import at, spot_bar, write_tables
from tickwarden.functions.prices import PRICE_OHLC
from tickwarden.operators import crowding
from tickwarden.operators.ordering import ARRIVAL_ORDER, TIME_ORDER
from tickwarden.operators.quantiles import (
    interpolated_quantiles,
    rank_values,
    weighted_median,
)
from tickwarden.operators.series import Series
from tickwarden.operators.validation import validate_spot
from tickwarden.sources.tables import read_table
from tickwarden.storage.scratch import stage

ORDERINGS = pytest.mark.parametrize(
    "ordering", [ARRIVAL_ORDER, TIME_ORDER], ids=["seq", "ts"]
)


@pytest.fixture(scope="module")
def bars(spark, tmp_path_factory):
    """Return bars with two skewed symbols (one null); about half the rows share a timestamp."""
    rng = random.Random(5)
    symbols = ["HOT"] * 300 + [None] * 80 + ["CALM"] * 12 + ["ONCE"]
    seq_numbers = rng.sample(range(-400, 400), 350) + [
        rng.randrange(2**62) for _ in range(43)
    ]
    records = [
        spot_bar(
            rng.choice([at(30), at(rng.randrange(60), rng.randrange(4))]),
            rng.choice([None, *range(-20, 60)]),
            symbol=symbol,
            seq=seq,
            volume=rng.randrange(5),
        )
        for symbol, seq in zip(
            symbols, rng.sample(seq_numbers, len(seq_numbers)), strict=True
        )
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("series"), spot_bars=records)
    return read_table(spark, data_dir, "spot_bars")


def test_only_keys_above_row_limit_are_skewed(bars, tiny_groups):
    assert crowding.is_skewed(bars, ["symbol"])
    assert crowding.is_skewed(bars.where("symbol IS NULL"), ["symbol"])
    assert not crowding.is_skewed(bars.where("symbol IN ('CALM', 'ONCE')"), ["symbol"])
    assert not crowding.is_skewed(bars, ["seq"])


def test_highly_compressible_hot_key_is_split_at_default_limit(spark):
    skewed_df = spark.range(2_000_000).selectExpr(
        "id AS seq", "'HOT' AS symbol", "TIMESTAMP_NTZ '2026-03-23 09:15' AS ts"
    )
    skewed_df = stage(skewed_df)
    assert skewed_df.select(F.max("_metadata.file_size")).first()[0] < 500_000
    assert crowding.is_skewed(skewed_df, ["symbol"])
    for key_stats in (None, crowding.Census.take(skewed_df)):
        assert Series.plan(skewed_df, ["symbol"], ARRIVAL_ORDER, key_stats).blocks
        assert Series.plan(skewed_df, ["symbol"], TIME_ORDER, key_stats).blocks


def test_long_history_is_counted_once_and_scanned_once(spark, monkeypatch):
    history_df = spark.range(300_000).selectExpr(
        "id AS seq",
        "IF(id % 3 = 0, 'CALM', 'LONG') AS symbol",
        "TIMESTAMP_NTZ '2026-03-23 09:15' + make_dt_interval(0, 0, int(id)) AS ts",
        *[f"100D + id % 2 AS {price_col}" for price_col in PRICE_OHLC],
    )
    monkeypatch.delattr("tickwarden.operators.series.choose_blocks")
    validated_df = validate_spot(stage(history_df)).select(
        "seq", "symbol", "ts", *PRICE_OHLC, "anomaly_code"
    )
    assert validated_df.toArrow().num_rows == 300_000
    final_plan = physical_plan(validated_df).partition("== Initial Plan ==")[0]
    assert (final_plan.count("Scan parquet"), final_plan.count("- Exchange")) == (1, 3)


def test_small_input_uses_plain_window(bars):
    assert Series.plan(bars, ["symbol"], TIME_ORDER).blocks == ()


@ORDERINGS
@pytest.mark.parametrize(("before", "after"), [(1, 0), (3, 1), (0, 2)])
def test_sliding_window_over_blocks_matches_plain_window(
    bars, tiny_groups, ordering, before, after
):
    def with_neighbours(df, window):
        neighbour_seqs = expr("collect_list(string(seq))").over(
            window.rowsBetween(-before, after)
        )
        return df.withColumn("nearby", neighbour_seqs)

    series = Series.plan(bars, ["symbol"], ordering)
    assert len(series.blocks) > 1
    symbol_window = Window.partitionBy("symbol").orderBy(*ordering.columns)
    assert_same_rows(
        series.slide(bars, with_neighbours, before, after),
        with_neighbours(bars, symbol_window),
    )


@ORDERINGS
def test_running_aggregates(bars, tiny_groups, ordering):
    series = Series.plan(bars, ["symbol"], ordering)
    symbol_window = Window.partitionBy("symbol").orderBy(*ordering.columns)
    preceding_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    close = col("close_px")
    assert_same_rows(
        series.with_sum_before(bars, "so_far", close),
        bars.withColumn("so_far", zeroifnull(F.sum(close).over(preceding_window))),
    )
    assert_same_rows(
        series.with_max_before(bars, "so_far", close),
        bars.withColumn("so_far", F.max(close).over(preceding_window)),
    )


def test_totals(bars, tiny_groups):
    series = Series.plan(bars, ["symbol"], TIME_ORDER)
    assert_same_rows(
        series.with_totals(bars, {"copies": count("*")}, by=["ts"]),
        bars.withColumn("copies", count("*").over(Window.partitionBy("symbol", "ts"))),
    )


@pytest.mark.parametrize(
    "limit", [30, 4_000], ids=["blocks counted", "blocks estimated"]
)
def test_window_size_is_bounded_with_many_duplicates(
    spark, tmp_path, tiny_groups, limit
):
    def with_window_size(df, window):
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumn("size", count("*").over(unbounded_window))

    spark.conf.set(crowding.MAX_GROUP_ROWS_KEY, str(limit))
    data_dir = write_tables(tmp_path, spot_bars=[spot_bar(at(0), 1.0)] * 80_000)
    duplicates_df = read_table(spark, data_dir, "spot_bars")
    sizes_df = Series.plan(duplicates_df, ["symbol"], TIME_ORDER).slide(
        duplicates_df, with_window_size, before=1
    )
    assert sizes_df.agg(count("*"), F.max("size") <= 2 * limit).first() == (
        80_000,
        True,
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_weighted_quantiles(bars, request, crowded):
    if crowded:
        request.getfixturevalue("tiny_groups")
    values_df = bars.selectExpr(
        "symbol", "close_px / 7 AS value", "volume + 1 AS weight"
    ).dropna()
    probabilities = {"lowest": 0.0, "median": 0.5, "p99": 0.99, "highest": 1.0}
    result = rank_values(values_df, ["symbol"]).groupBy("symbol")
    result = result.agg(
        weighted_median().alias("centre"), *interpolated_quantiles(probabilities)
    ).collect()
    groups = dict(list(values_df.toPandas().groupby("symbol")))
    assert len(result) == len(groups)
    for row in result:
        expanded_values = np.repeat(groups[row.symbol].value, groups[row.symbol].weight)
        assert row[2:] == pytest.approx(
            np.quantile(expanded_values, list(probabilities.values()))
        )
        min_abs_deviation = np.abs(expanded_values - row.median).sum()
        assert np.abs(expanded_values - row.centre).sum() == pytest.approx(
            min_abs_deviation
        )
