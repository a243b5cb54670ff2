"""Test model fits and approximate statistics against brute-force results on the same data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import explode, expr, lit, sequence, spark_partition_id

from tests.compare import assert_same_rows, run_sql
from tests.rows import at, make_dataframe, futures_bar, quote, spot_bar, write_tables
from tickwarden.definitions import expand_sql
from tickwarden.models import sigma_clip, smile, tick_classifier
from tickwarden.operators import chain_profile
from tickwarden.operators.chain import compute_distinct_synthetics
from tickwarden.operators.parity import compute_parity_error_quantiles
from tickwarden.plans.access.timings import approx_latency_percentiles
from tickwarden.plans.estimation import distributions, fits
from tickwarden.sources.tables import read_tables
from tickwarden.storage.scratch import stage

years_to_expiry_sql = "(epoch_us({} + TIME '15:30') - epoch_us(ts)) / 31536000e6".format
MATCHED_BARS = "{{last_sent_spot}} s JOIN {{last_sent_futures}} f USING (symbol, ts)"
QUOTES_WITH_SPOT = "option_quotes o LEFT JOIN {{last_sent_spot}} s USING (symbol, ts)"


@pytest.fixture(params=["dirty_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_to_pandas(sql, data_dir):
    return run_sql(expand_sql(sql), data_dir).to_pandas()


def pair_with_input_rows(result_df, input_pdf, keys):
    """Assert that the group keys match, then pair each result row with its input group."""
    groups = dict(list(input_pdf.groupby(keys)))
    rows = result_df.collect()
    assert sorted(row[: len(keys)] for row in rows) == sorted(groups) != []
    return [(row, groups[row[: len(keys)]]) for row in rows]


def assert_approx_quantile(estimate, values, probability):
    assert np.isclose(values, estimate, rtol=1e-9).any()
    assert (values < estimate - 1e-9).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate + 1e-9).sum() >= (probability - 0.001) * len(values) - 1


@pytest.mark.parametrize("coefficients", [(0.2, 0.0, 0.0), (0.2, -0.4, 30.0)])
def test_iv_smile_fit_recovers_exact_coefficients(spark, coefficients):
    curve = np.polynomial.Polynomial(coefficients)
    strikes = range(19_900, 20_300, 50)
    quotes = [
        quote(at(0), "CE", 1, strike=k, iv=curve(math.log(k / 20_000))) for k in strikes
    ]
    spot_df = make_dataframe(spark, "spot_bars", [spot_bar(at(0), 20_000)])
    fit = smile.fit_iv_smile(
        make_dataframe(spark, "option_quotes", quotes), spot_df
    ).first()
    assert fit[-4:] == pytest.approx((*coefficients, 0), abs=1e-7)


def test_sigma_clip_large_outlier_does_not_mask_smaller_outlier(spark):
    basis_values = [10] * 20 + [60, 9_000]
    spot_df = make_dataframe(
        spark, "spot_bars", [spot_bar(at(i), 100) for i in range(len(basis_values))]
    )
    futures = [futures_bar(at(i), 100 + basis) for i, basis in enumerate(basis_values)]
    daily_stats = sigma_clip.basis_sigma_clip(
        spot_df, make_dataframe(spark, "futures_bars", futures)
    ).first()
    assert daily_stats[2:] == (22, 2, 2, 10, 0)


def test_sigma_clip_keeps_boundary_values_regardless_of_row_order(spark):
    basis_values = [10] * 17 + [13, 7]
    permute = np.random.default_rng(0).permutation
    bars = [
        (at(i, day), int(basis))
        for day in range(60)
        for i, basis in enumerate(permute(basis_values))
    ]
    daily_stats_df = sigma_clip.basis_sigma_clip(
        make_dataframe(spark, "spot_bars", [spot_bar(ts, 100) for ts, _ in bars]),
        make_dataframe(
            spark, "futures_bars", [futures_bar(ts, 100 + basis) for ts, basis in bars]
        ),
    )
    assert [row[2:] for row in daily_stats_df.collect()] == [(19, 0, 0, 10, 1)] * 60


def test_hourly_latency_percentiles_are_within_rank_error(spark, data_dir):
    calls_pdf = query_to_pandas(
        """SELECT DISTINCT *, date_trunc('hour', started_at) AS hour_start FROM call_log
           WHERE latency_ms IS NOT NULL AND n_timestamps > 0""",
        data_dir,
    )
    hourly_df = approx_latency_percentiles(spark, data_dir)
    for row, group in pair_with_input_rows(
        hourly_df, calls_pdf, ["api_name", "hour_start"]
    ):
        assert row.n_calls == len(group)
        assert_approx_quantile(
            row.median_ms, group.latency_ms / group.n_timestamps, 0.5
        )
        assert_approx_quantile(row.p99_ms, group.latency_ms / group.n_timestamps, 0.99)


def test_parity_error_quantiles(spark, data_dir):
    errors_pdf = query_to_pandas(
        "SELECT symbol, abs(synthetic - (near_month_close - strike) * exp(-0.065 * "
        + years_to_expiry_sql("expiry")
        + """)) AS gap FROM {{pair_calls_puts}} JOIN futures_bars USING (symbol, ts)
          WHERE expiry = near_month_expiry AND gap IS NOT NULL""",
        data_dir,
    )
    quantiles_df = distributions.approx_parity_error_quantiles(spark, data_dir)
    for row, group in pair_with_input_rows(quantiles_df, errors_pdf, ["symbol"]):
        assert row.n_values == len(group)
        for estimate, probability in zip(row[2:], (0.5, 0.95, 0.99), strict=True):
            assert_approx_quantile(estimate, group.gap, probability)


def test_parity_error_quantiles_with_many_conflicting_duplicates(spark):
    rng = np.random.default_rng(0)
    calls, puts = (rng.integers(0, 4_000, 1_500) / 4 for _ in range(2))
    settlement = at(375, day=3)
    sides = [("CE", calls), ("PE", puts)]
    quotes = [
        quote(settlement, side, price) for side, prices in sides for price in prices
    ]
    quotes = make_dataframe(spark, "option_quotes", quotes)
    futures_df = make_dataframe(
        spark, "futures_bars", [futures_bar(settlement, 20_100)]
    )
    result = compute_parity_error_quantiles(futures_df, quotes).first()
    errors = abs(calls[:, None] - puts - 100)
    assert result.n_values == errors.size
    for estimate, probability in zip(result[2:], (0.5, 0.95, 0.99), strict=True):
        assert_approx_quantile(estimate, errors.ravel(), probability)
    partition_sizes = (
        compute_distinct_synthetics(quotes)
        .groupBy(spark_partition_id())
        .count()
        .toPandas()["count"]
    )
    assert partition_sizes.max() < 0.5 * partition_sizes.sum()


def test_chain_cardinality(spark, data_dir):
    quotes_pdf = query_to_pandas(
        "SELECT ts::DATE AS day, * FROM option_quotes", data_dir
    )
    quotes_pdf = quotes_pdf.dropna(subset=["ts", "strike", "side"])
    estimates_df = distributions.approx_chain_cardinality(spark, data_dir)
    for row, group in pair_with_input_rows(estimates_df, quotes_pdf, ["day", "expiry"]):
        keys = ["symbol", "strike", "side", "ts"]
        exact_counts = [
            len(group.drop_duplicates(keys[:n_keys])) for n_keys in (1, 3, 4)
        ]
        assert row.n_rows == len(group)
        assert row[3:] == pytest.approx(exact_counts, rel=0.02)


def test_large_chain_cardinality_estimate_is_within_tolerance(spark):
    quotes_df = make_dataframe(spark, "option_quotes", [quote(at(0), "CE", 1)])
    quotes_df = quotes_df.withColumn("strike", explode(sequence(lit(1), lit(300_000))))
    assert chain_profile.estimate_chain_cardinality(
        quotes_df
    ).first().n_quotes == pytest.approx(3e5, rel=0.03)


def test_classifier_meets_auc_threshold_on_test_set(spark, sample_dir, tmp_path):
    scored_pdf = fits.bad_tick_classifier(spark, sample_dir, str(tmp_path)).toPandas()
    assert (tmp_path / "tick_classifier" / "metadata").is_dir()
    assert scored_pdf.p_bad.between(0, 1).all()
    assert (scored_pdf.predicted_bad == (scored_pdf.p_bad >= 0.5)).all()
    test_pdf = scored_pdf[scored_pdf.data_split == "test"]
    bad_scores, good_scores = (
        test_pdf.p_bad[test_pdf.label == label].to_numpy() for label in (True, False)
    )
    area_under_curve = (np.sign(bad_scores[:, None] - good_scores).mean() + 1) / 2
    assert area_under_curve >= 0.85


def test_classifier_labels_and_splits(spark, dirty_dir):
    expected = query_to_pandas(
        """SELECT seq, label,
               IF(label IS NULL, 'unlabelled', IF(seq % 5 = 0, 'test', 'train')) AS data_split
           FROM spot_bars LEFT JOIN (
               SELECT spot_seq AS seq, last(is_bad ORDER BY reviewed_at, review_id) AS label
               FROM tick_reviews WHERE is_bad IS NOT NULL GROUP BY ALL
           ) USING (seq) WHERE ts IS NOT NULL ORDER BY seq""",
        dirty_dir,
    )
    scored_df = fits.bad_tick_classifier(spark, dirty_dir).where(
        "p_bad BETWEEN 0 AND 1"
    )
    pd.testing.assert_frame_equal(
        scored_df.select(*expected).orderBy("seq").toPandas(), expected
    )


def test_held_out_labels_do_not_leak_into_scores(spark, dirty_dir):
    *bar_dfs, reviews_df = read_tables(
        spark, dirty_dir, "spot_bars", "futures_bars", "tick_reviews"
    )
    features_df = stage(tick_classifier.build_tick_features(*bar_dfs))

    def fit_and_score(labels_df):
        ticks_df = tick_classifier.label_ticks(features_df, labels_df)
        model = tick_classifier.fit_tick_model(ticks_df)
        return tick_classifier.score_ticks(ticks_df, model).selectExpr(
            "seq", "string(p_bad)"
        )

    flipped_df = reviews_df.withColumn("is_bad", expr("is_bad != (spot_seq % 5 = 0)"))
    assert_same_rows(fit_and_score(flipped_df), fit_and_score(reviews_df))


def test_classifier_scores_zero_without_labels(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, spot_bars=[spot_bar(at(0), 100), spot_bar(at(1), None)]
    )
    assert [
        bar.p_bad for bar in fits.bad_tick_classifier(spark, data_dir).collect()
    ] == [0, 0]
