"""Tests for PII patterns and the CRF tagger. All names, addresses and numbers are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    collect_ordered_by_id,
    documents,
    edge_case_rows,
    generate_text,
)
from tickwarden.llm.crf import marginals, viterbi
from tickwarden.llm.jobs import personal_data_spans
from tickwarden.llm.personal_data import (
    find_base_spans,
    find_pii,
    fit_pii_tagger,
    redact_pii,
)
from tickwarden.llm.tables import LABELLED_SPANS_SCHEMA

FRAGMENTS = [
    *"a@.-+ (é",
    "x.y",
    "1",
    "25",
    "256",
    "0",
    "4111111111111111",
    "555 0100",
    "1.2.",
]


def example(rng, n_words=12):
    """Return a text containing a name, local phone number or non-PII date, and its PII spans."""
    first, last = (generate_text(rng, 1)[:-1] for _ in range(2))
    digits = [rng.randrange(10**width, 10 ** (width + 1)) for width in (2, 2, 3, 1, 1)]
    label, title, value = rng.choice(
        [
            ("name", "Dr. ", f"{first} {last}"),
            ("phone", "", "{}-{}-{}".format(*digits[:3])),
            (None, "", "{}-{}-{}".format(*digits[2:])),
        ]
    )
    prefix = f"{generate_text(rng, n_words)[:-1]} {title}"
    spans = [(label, len(prefix), len(prefix + value))] if label else []
    return f"{prefix}{value} {generate_text(rng, 12).lower()}", spans


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(1)
    edge_cases = [
        (None, None),
        ("", []),
        ("Ba.", [(None, 0, 1), ("name", None, 1), ("name", 7, 9), None]),
    ]
    return fit_pii_tagger(
        spark.createDataFrame(
            [example(rng) for _ in range(300)] + edge_cases, LABELLED_SPANS_SCHEMA
        )
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=30).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [span[:3] for span in find_base_spans(text)] == brute_force.find_pii_spans(
        text
    )


def test_find_base_spans_runs_in_linear_time():
    for filler in ("a", "1", "@a.", "+1 ", "1."):
        assert find_base_spans(filler * 200_000 + ", a@b.c")[-1][0] == "email"


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(5, 1, 3))
    transitions = rng.normal(size=(3, 3))
    paths = np.array(list(product(range(3), repeat=5)))
    path_scores = emissions[np.arange(5), 0, paths].sum(1) + transitions[
        paths[:, :-1], paths[:, 1:]
    ].sum(1)
    (best_path,) = viterbi(emissions.transpose(0, 2, 1), transitions).T
    assert best_path.tolist() == paths[path_scores.argmax()].tolist()
    log_partition, state_marginals, transition_counts = marginals(
        emissions, transitions
    )
    path_probs = np.exp(path_scores - log_partition)
    assert path_probs.sum() == pytest.approx(1)
    assert state_marginals[2, 0] == pytest.approx(np.bincount(paths[:, 2], path_probs))
    assert transition_counts[1, 2] == pytest.approx(
        ((paths[:, :-1] == 1) & (paths[:, 1:] == 2)).sum(1) @ path_probs
    )


def test_detects_unseen_spans_at_any_offset(spark, tagger):
    rng = random.Random(2)
    texts, expected = zip(*[example(rng, n_words) for n_words in range(1, 400)])
    predicted = collect_ordered_by_id(
        find_pii(documents(spark, texts), tagger), "spans"
    )
    is_correct = [
        [span[:3] for span in pred] == gold for pred, gold in zip(predicted, expected)
    ]
    assert np.mean(is_correct) >= 0.98


def test_redaction_covers_base_and_tagged_spans(spark, tagger):
    text = "😀 ba Dr. Kora Vilo ta a@1.2.3.4 mi 555-010-0199 nu +1 555-010-0199 re"
    assert collect_ordered_by_id(
        redact_pii(documents(spark, [text, None]), tagger), "text"
    ) == [
        "😀 ba Dr. [NAME] ta [EMAIL] mi [PHONE] nu [PHONE] re",
        None,
    ]


def test_handles_edge_case_rows(odd_docs, tagger):
    rows = find_pii(odd_docs, tagger).collect()
    assert [row.spans for row in rows] == [[]] * len(edge_case_rows())
    assert redact_pii(odd_docs, tagger).collect() == odd_docs.collect()


def test_uses_only_patterns_without_training_data(spark, no_docs):
    untrained_tagger = fit_pii_tagger(spark.createDataFrame([], LABELLED_SPANS_SCHEMA))
    spans_df = find_pii(documents(spark, ["at 10.0.0.1"]), untrained_tagger)
    assert collect_ordered_by_id(spans_df, "spans") == [[("ip", 3, 11, True)]]
    assert find_pii(no_docs, untrained_tagger).collect() == []


def test_job_trains_on_labelled_spans_in_data_dir(spark, tmp_path):
    rng = random.Random(5)
    labelled = spark.createDataFrame(
        [example(rng) for _ in range(300)], LABELLED_SPANS_SCHEMA
    )
    labelled.write.parquet(f"{tmp_path}/labelled_spans.parquet")
    docs = documents(
        spark, ["Bako mi 555-555-0100 nure ta a@b.test", "Bako mi nure ta."]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spans_df = personal_data_spans(spark, str(tmp_path))
    assert collect_ordered_by_id(spans_df, "spans") == ["phone:8:20,email:29:37", ""]
