"""Tests for the toxicity and quality classifiers on held-out documents, using synthetic insults."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    collect_ordered_by_id,
    documents,
    id_counts,
    labels,
    edge_case_rows,
    generate_text,
)
from tickwarden.llm import jobs
from tickwarden.llm.quality import fit_quality, grade_quality
from tickwarden.llm.tables import held_out, read_documents, read_labels
from tickwarden.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tickwarden.llm.training import SampleLimit, collect_examples, minimize

INSULTS = ["zorkface", "zorkhead", "grumblet", "snivvel"]


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(1)
    toxic_labels = [int(i % 4 == 0) for i in range(200)]
    phrases = [
        f" You {rng.choice(INSULTS)}! " if toxic else " You! " for toxic in toxic_labels
    ]
    texts = [
        generate_text(rng, rng.randint(9, 90)) + phrase + generate_text(rng, 30)
        for phrase in phrases
    ]
    return fit_toxicity(
        documents(spark, texts), labels(spark, [*toxic_labels, None, 1])
    )


def test_minimize_converges_on_quadratic():
    scales = np.array([1, 30, 900])
    centre = np.array([3, -2, 0.5])
    solution = minimize(
        lambda x: (scales @ (x - centre) ** 2, 2 * scales * (x - centre)),
        np.zeros(3),
        50,
    )
    assert solution == pytest.approx(centre, abs=1e-3)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    texts = [f"text {i:03}" for i in range(100)]
    df = documents(spark, [*texts, *texts, "long" * 100]).withColumn("label", lit(0))
    byte_limited = collect_examples(df, SampleLimit(50, 87)).texts.to_pylist()
    row_limited = collect_examples(
        df.repartition(3), SampleLimit(10, 800)
    ).texts.to_pylist()
    assert byte_limited == row_limited and len(set(row_limited) & set(texts)) == 10


def test_reports_span_of_toxic_sentence(spark, toxicity):
    rng = random.Random(2)
    prefix = "😀 " + generate_text(rng, 50_000) + " "
    sentence = "Mi ZORKBRAIN grumblet ta?!"
    texts = [
        prefix + sentence + " " + generate_text(rng, 20),
        generate_text(rng, 100_000),
        "You!",
    ]
    toxic, *clean = sorted(score_toxicity(documents(spark, texts), toxicity).collect())
    assert toxic.predicted == 1
    assert [toxic.text[start:end] for start, end, _ in toxic.offending] == [sentence]
    assert [(row.predicted, row.offending) for row in clean] == [(0, [])] * 2


def test_combines_sentence_scores_with_noisy_or(spark, toxicity):
    texts = ["", "Snivvel.", "Zorkish.", "Snivvel. Zorkish."]
    baseline, first, second, both = 1 - np.array(
        collect_ordered_by_id(
            score_toxicity(documents(spark, texts), toxicity), "score"
        )
    )
    assert (
        both == pytest.approx(first * second / baseline, rel=1e-3) and second < baseline
    )


def test_held_out_labels_do_not_affect_weights(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    labels_df = read_labels(spark, sample_dir)
    flipped_df = labels_df.withColumn(
        "toxic", F.abs(col("toxic") - held_out().cast("int"))
    )
    model, flipped_model = (
        jobs.train_toxicity_model(docs, df) for df in (labels_df, flipped_df)
    )
    assert model.cues.tolist() == flipped_model.cues.tolist() != []
    assert model.weights.tolist() == flipped_model.weights.tolist()


@pytest.mark.parametrize(
    ("job", "is_right"),
    [
        (jobs.toxicity_scores, "predicted = toxic"),
        (jobs.quality_grades, "int(keep) = quality"),
    ],
)
def test_held_out_accuracy_on_sample_data(spark, sample_dir, job, is_right):
    eval_df = (
        job(spark, sample_dir)
        .filter("held_out")
        .join(read_labels(spark, sample_dir), "doc_id")
    )
    assert eval_df.selectExpr(f"avg(int({is_right}))").first()[0] >= 0.95


def test_quality_grades_track_spam_ratio(spark):
    rng = random.Random(3)
    grades = [i % 4 for i in range(400)]
    texts = [
        generate_text(rng, 20 * grade + 1) + " BUY$$" * 20 * (3 - grade)
        for grade in grades
    ]
    docs = documents(spark, texts)
    model = fit_quality(docs, labels(spark, [*grades[:300], None, 7]), n_grades=4)
    assert (np.diff(model.thresholds) > 0).all()
    eval_df = grade_quality(docs.filter("doc_id >= 302"), model, min_grade=2)
    assert (
        np.mean(
            np.round(collect_ordered_by_id(eval_df, "expected_grade")) == grades[302:]
        )
        >= 0.95
    )
    assert (
        np.mean(collect_ordered_by_id(eval_df, "keep") == (np.array(grades[302:]) >= 2))
        >= 0.95
    )


def test_handles_edge_case_rows(spark, odd_docs, toxicity):
    scored_df = score_toxicity(odd_docs, toxicity).filter(
        "score BETWEEN 0 AND 0.5 AND key = 'mine'"
    )
    assert id_counts(scored_df.collect()) == id_counts(edge_case_rows())
    assert drop_toxic(odd_docs, toxicity).collect() == odd_docs.collect()
    graded_df = grade_quality(
        odd_docs, fit_quality(odd_docs, labels(spark, [0, 2, 0, 2, 0]), 3)
    )
    assert graded_df.filter("expected_grade BETWEEN 0 AND 2").count() == len(
        edge_case_rows()
    )


def test_scores_text_with_invalid_utf8(spark, toxicity):
    docs = spark.sql("SELECT concat(string(X'FFC3'), ' grumblet') AS text")
    assert score_toxicity(docs, toxicity).select("predicted").first()[0] == 1


def test_models_fitted_without_labels_reject_nothing(spark, no_docs):
    docs = documents(spark, ["Some text.", None])
    no_labels = labels(spark, [])
    assert collect_ordered_by_id(
        score_toxicity(docs, fit_toxicity(no_docs, no_labels)), "predicted"
    ) == [0, 0]
    graded_df = grade_quality(docs, fit_quality(no_docs, no_labels, n_grades=3))
    assert collect_ordered_by_id(graded_df, "score") == pytest.approx(
        [2 / 3] * 2, abs=0.01
    )
