"""Integration tests for the corpus pipeline and CLI. Toxic terms and secrets are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    collect_ordered_by_id,
    documents,
    id_counts,
    generate_text,
    table,
)
from tickwarden.llm.__main__ import JOBS, main
from tickwarden.llm.tables import (
    EMBEDDINGS_SCHEMA,
    LABELLED_SPANS_SCHEMA,
    LABELS_SCHEMA,
)
from tickwarden.storage.scratch import stage


def write_corpus(data_dir, docs, labels=()):
    spark = docs.sparkSession
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(list(labels), LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame([], EMBEDDINGS_SCHEMA).write.parquet(
        f"{data_dir}/embeddings.parquet"
    )
    spark.createDataFrame([], LABELLED_SPANS_SCHEMA).write.parquet(
        f"{data_dir}/labelled_spans.parquet"
    )
    return str(data_dir)


def run_stages(docs, data_dir):
    results = {}
    for name, transform in corpus_pipeline.STAGES:
        results[name] = docs = stage(transform(docs.sparkSession, docs, data_dir))
    return results


@pytest.fixture(scope="module")
def empty_dir(no_docs, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"), no_docs)


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 60) + " Grumblet!" * (doc_id % 10 == 0)
        for doc_id in range(400)
    ]
    texts[1] += " password=made-up-for-the-test"
    texts += [texts[2], texts[3].upper()]
    docs = table(
        spark,
        [(n, text, "en", "web" if n % 4 else "books") for n, text in enumerate(texts)],
    )
    labels = [(doc_id, 1, int(doc_id % 10 == 0)) for doc_id in range(200)]
    results = run_stages(docs, write_corpus(tmp_path, docs, labels))

    clean_ids = [doc_id for doc_id in range(400) if doc_id % 10]
    assert collect_ordered_by_id(results["toxicity"], "text") == [
        texts[doc_id] for doc_id in [*clean_ids, 400, 401]
    ]
    assert collect_ordered_by_id(results["near_dedup"], "text") == [
        texts[doc_id] for doc_id in clean_ids
    ]
    texts[1] = texts[1].replace("password=made-up-for-the-test", "[REDACTED]")
    assert collect_ordered_by_id(results["secret_scan"], "text") == [
        texts[doc_id] for doc_id in clean_ids
    ]
    assert collect_ordered_by_id(results["secret_scan"], "n_chars") == [
        len(texts[doc_id]) for doc_id in clean_ids
    ]
    source_counts = dict(results["mixing"].groupBy("source").count().collect())
    assert (
        source_counts["books"] / 80 > 0.88 and 0.68 < source_counts["web"] / 280 < 0.83
    )
    first_pieces = results["packing"].filter("start = 0").collect()
    assert id_counts(first_pieces) == id_counts(results["mixing"].collect())


def test_filters_unlabelled_batch_using_labelled_corpus(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 60) + " Grumblet!" * (doc_id % 10 == 0)
        for doc_id in range(202)
    ]
    labels = [(doc_id, 1, int(doc_id % 10 == 0)) for doc_id in range(200)]
    data_dir = write_corpus(tmp_path, documents(spark, texts[:200]), labels)
    batch = table(
        spark, [(doc_id, texts[doc_id], "en", "web") for doc_id in (200, 201)]
    )
    assert (
        collect_ordered_by_id(
            corpus_pipeline.reject_toxic(spark, batch, data_dir), "text"
        )
        == texts[201:]
    )


def test_run_cleans_up_intermediate_outputs(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    data_dir = write_corpus(
        tmp_path, documents(spark, [generate_text(rng, 60) for _ in range(30)])
    )
    monkeypatch.setattr(
        "tickwarden.storage.scratch.shared_root", lambda _: f"{tmp_path}/work"
    )
    pieces = corpus_pipeline.run(spark, data_dir)
    assert len(list(tmp_path.glob("work/*/*"))) == 1
    assert pieces.count() > 0


def test_edge_case_rows_and_extra_columns_pass_through(odd_docs, empty_dir):
    *filtered, packed = run_stages(odd_docs, empty_dir).values()
    assert all(df.dtypes == odd_docs.dtypes for df in filtered)
    assert (
        packed.filter("start = 0").count()
        == filtered[-1].filter("key = 'mine'").count()
        > 0
    )


@pytest.mark.parametrize(
    "job", [*JOBS.values(), corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_tables_give_empty_results(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_cli_saves_result(spark, sample_dir, tmp_path):
    main(["secret_findings", "--data", sample_dir, "--save", f"{tmp_path}/found"])
    assert spark.read.parquet(f"{tmp_path}/found").filter("n_assign > 0").count() > 0
