"""Tests for fitting sampling rates so that expected token counts match the mixture targets."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import id_counts, edge_case_rows, generate_text, table
from tickwarden.llm.domains import fit_domain_model
from tickwarden.llm.features import extract_text_features
from tickwarden.llm.jobs import fit_balanced_mixture
from tickwarden.llm.mixing import (
    assign_rates,
    fit_mixture,
    resample,
    temperature_weights,
)
from tickwarden.llm.training import SampleLimit
from tickwarden.storage.scratch import stage

SYLLABLES = {"en": "ba ko mi nu", "de": "sch ach ung ei", "fr": "eau oi que é"}


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus skewed by language and source, with some bilingual texts and 1/3 null lang."""
    rng, rows = random.Random(1), []
    for doc_id in range(3_000):
        lang, other_lang = rng.choices(list(SYLLABLES), [6, 3, 1], k=2)
        halves = [
            generate_text(rng, 20, SYLLABLES[code])
            for code in (lang, lang if doc_id % 9 else other_lang)
        ]
        source = rng.choice(["web", "web", "web", "books", "news", None])
        rows.append((doc_id, " ".join(halves), lang if doc_id % 3 else None, source))
    return stage(table(spark, rows))


@pytest.fixture(scope="module")
def model(corpus):
    return fit_domain_model(
        corpus, corpus.selectExpr("doc_id", "lang AS label"), list(SYLLABLES)
    )


def test_expected_and_sampled_totals_meet_domain_and_source_targets(corpus, model):
    mixture = fit_mixture(
        corpus, model, {"en": 2, "de": 1, "fr": 1}, ["web"], {"web": 1, None: 4}, 0.8
    )
    rates = assign_rates(corpus, mixture).toPandas()
    posteriors = np.stack(rates.posteriors)
    budget = 0.8 * 40 * len(rates)
    assert rates.rate.between(0, 4).all() and (posteriors.max(axis=1) < 0.9).any()
    for multipliers, tolerance in ((rates.rate, 0.0011), (rates.copies, 0.03)):
        token_shares = (multipliers * rates.n_tokens).to_numpy() / budget
        assert token_shares @ posteriors == pytest.approx(
            [0.5, 0.25, 0.25], abs=tolerance
        )
        assert token_shares[rates.source == "web"].sum() == pytest.approx(
            0.2, abs=tolerance
        )
    sampled = id_counts(resample(corpus.repartition(3), mixture).collect())
    assert sampled == dict(
        zip(rates.doc_id[rates.copies > 0], rates.copies[rates.copies > 0])
    )


def test_rates_are_clipped_at_zero(corpus, model):
    mixture = fit_mixture(
        corpus, model, {"en": 1, "de": 1}, ["web"], {"web": 1, None: 9}, 0.5, 9, 0.005
    )
    assert len(mixture.descent.steps) > 1
    assert mixture.expected == pytest.approx(mixture.targets, abs=0.005 * 60_000)


def test_infeasible_targets_give_closest_feasible_totals(corpus, model):
    mixture = fit_mixture(corpus, model, {"fr": 1}, max_rate=2, max_steps=4)
    rates = assign_rates(corpus, mixture).toPandas().groupby("lang").rate.mean()
    assert rates.to_dict() == pytest.approx({"en": 0, "de": 0, "fr": 2}, abs=0.02)
    assert mixture.expected[2] < mixture.targets[2] / 4


@pytest.mark.parametrize("budget, max_rate", [(1.0, 4.0), (0.8, 1.0)])
def test_meets_per_source_targets_with_many_small_sources(spark, budget, max_rate):
    rng = random.Random(2)
    sources = ["hot"] * 200 + [None, *map(str, range(399))]
    docs = table(
        spark,
        [(i, generate_text(rng, 20), "en", name) for i, name in enumerate(sources)],
    )
    rates = assign_rates(docs, fit_balanced_mixture(docs, budget, max_rate)).toPandas()
    small_rate = min(600 * budget / (200**0.7 + 400), 0.95 * max_rate)
    hot_rate = (600 * budget - 400 * small_rate) / 200
    is_hot = rates.source == "hot"
    assert rates.rate[is_hot].mean() == pytest.approx(hot_rate)
    assert list(rates.rate[~is_hot]) == pytest.approx([small_rate] * 400)


def test_handles_sources_missing_from_fit_or_corpus(corpus, model):
    mixture = fit_mixture(
        corpus.where("source != 'news'"), model, temperature_weights(0.5, 3), None
    )
    rates = assign_rates(corpus, mixture).toPandas()
    unseen_rates = rates[rates.source == "news"].groupby("lang").rate.mean()
    assert len(rates) == 3_000 and unseen_rates["en"] < 1 < unseen_rates["fr"]
    mixture = fit_mixture(
        corpus, model, dict, ["absent"], {"absent": 1, None: 3}, max_steps=1
    )
    assert mixture.targets[3:] == pytest.approx([30_000, 90_000])
    assert mixture.expected[3:] == pytest.approx([0, 90_000])


def generate_dialect_text(rng, dialect_id):
    """Generate text from a vocabulary unique to the given dialect."""
    return generate_text(
        rng, 30, " ".join(chr(ord("a") + dialect_id) + vowel for vowel in "aeio")
    )


@pytest.fixture(scope="module")
def dialects(spark):
    """Build a corpus with one dominant language and 23 rare ones."""
    rng = random.Random(3)
    lang_ids = [0] * 2_500 + list(range(1, 24)) * 12
    rows = [
        (i, generate_dialect_text(rng, lang), f"l{lang:02}", "web")
        for i, lang in enumerate(lang_ids)
    ]
    return stage(table(spark, rows))


def test_meets_per_language_targets_with_many_languages(dialects):
    mixture = fit_balanced_mixture(dialects, budget=1.0, max_rate=4.0)
    rates = assign_rates(dialects, mixture).toPandas().groupby("lang").rate.mean()
    counts = np.array([2_500] + [12] * 23)
    target_counts = counts.sum() * counts**0.7 / (counts**0.7).sum()
    assert mixture.model.domains == tuple(rates.index)
    assert mixture.targets == pytest.approx(30 * target_counts, rel=0.05)
    assert list(rates) == pytest.approx(target_counts / counts, rel=0.05)


@pytest.mark.parametrize(
    "bound", [SampleLimit(max_rows=60), SampleLimit(max_bytes=10_000)]
)
def test_small_sample_covers_every_domain(dialects, bound):
    labels_df = dialects.selectExpr("doc_id", "lang AS label").where(
        "doc_id < 2523 OR label != 'l23'"
    )
    model = fit_domain_model(
        dialects, labels_df, [f"l{lang:02}" for lang in range(24)], bound
    )
    texts = pa.array(
        [generate_dialect_text(random.Random(4), lang) for lang in range(24)]
    )
    assert list(model.posteriors(extract_text_features(texts)).argmax(axis=1)) == list(
        range(24)
    )


def test_tiny_source_converges_when_large_source_starts_near_target(spark):
    rng = random.Random(5)
    docs = table(
        spark,
        [
            (1, generate_text(rng, 9_997), "en", "large"),
            (2, generate_text(rng, 3), "en", "tiny"),
        ],
    )
    rates_df = assign_rates(docs, fit_balanced_mixture(docs, budget=1.0, max_rate=4.0))
    rates = dict(rates_df.select("source", "rate").collect())
    assert rates == pytest.approx({"large": (10_000 - 3 * 3.8) / 9_997, "tiny": 3.8})


def test_rejects_unknown_domains(corpus, model):
    with pytest.raises(ValueError, match="may only name"):
        fit_mixture(corpus, model, {"es": 1})


def test_temperature_weights_flatten_distribution_up_to_rate_cap():
    available = {"large": 81, "small": 16, "rare": 1, "none": 0}
    assert list(temperature_weights(0.5, 99)(available).values()) == pytest.approx(
        [9 / 14, 4 / 14, 1 / 14, 0]
    )
    assert temperature_weights(0.5, 2)(available)["rare"] == pytest.approx(2 / 98)
    assert sum(temperature_weights(0.5, 1.2)(available).values()) == pytest.approx(1)


def test_handles_edge_case_rows(odd_docs):
    mixture = fit_balanced_mixture(odd_docs, budget=1.0, max_rate=1.0)
    rates_df = assign_rates(odd_docs, mixture).where(
        "rate BETWEEN 0 AND 1 AND key = 'mine'"
    )
    assert id_counts(rates_df.collect()) == id_counts(edge_case_rows())
    assert resample(odd_docs, mixture).collect() == odd_docs.collect()
