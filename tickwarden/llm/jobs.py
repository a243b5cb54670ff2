"""Jobs that run the operators with production settings on a directory of corpus tables.

Each job takes a Spark session and the data directory, processes a full table, and returns a report
of ids, decisions and checksums rather than text. Held-out ids are never used for training.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    length,
    lit,
    map_from_arrays,
    sha2,
    size,
    when,
)

from tickwarden.llm import credentials, personal_data
from tickwarden.llm.domains import fit_domain_model
from tickwarden.llm.fingerprints import count_neighbours, fingerprint_texts
from tickwarden.llm.hamming import as_hex
from tickwarden.llm.mixing import (
    Mixture,
    assign_rates,
    fit_mixture,
    temperature_weights,
)
from tickwarden.llm.near_duplicates import near_duplicate_groups
from tickwarden.llm.neighbours import build_index, nearest_neighbours
from tickwarden.llm.packing import pack_documents
from tickwarden.llm.quality import fit_quality, grade_quality
from tickwarden.llm.repeats import remove_duplicate_substrings
from tickwarden.llm.spans import audit_columns
from tickwarden.llm.tables import (
    held_out,
    read_documents,
    read_embeddings,
    read_labelled_spans,
    read_labels,
)
from tickwarden.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tickwarden.operators.frames import join_aggregate
from tickwarden.storage.scratch import stage

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
QUERY_STRIDE = 20
MIX_EXPONENT = 0.7


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose shingle fingerprints differ in at most two bits."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", as_hex("fingerprint"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing duplicated 400-byte substrings."""
    deduplicated = remove_duplicate_substrings(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_removed = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and locate the offending sentences."""
    docs = read_documents(spark, data_dir)
    scored = score_toxicity(
        docs, train_toxicity_model(docs, read_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "offending"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade documents as low quality (0), good but toxic (1) or good (2); flag 1 and 2 to keep."""
    docs = read_documents(spark, data_dir)
    grade = when(col("quality") == 0, 0).when(col("quality") == 1, 2 - col("toxic"))
    train_labels = (
        read_labels(spark, data_dir).filter(~held_out()).withColumn("label", grade)
    )
    graded = grade_quality(docs, fit_quality(docs, train_labels, n_grades=3))
    return graded.select(
        "doc_id", held_out().alias("held_out"), "expected_grade", "score", "keep"
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates for a more balanced corpus of the same size."""
    docs = read_documents(spark, data_dir)
    mixture = fit_balanced_mixture(docs, budget=1.0, max_rate=4.0)
    domains = lit(list(mixture.model.domains)).cast("array<string>")
    posteriors = map_from_arrays(domains, "posteriors").alias("posteriors")
    with_rates = assign_rates(docs, mixture)
    return with_rates.select(
        "doc_id", "source", "n_tokens", posteriors, "rate", "copies"
    )


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_embeddings(spark, data_dir)
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours(build_index(vectors), queries)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens."""
    return pack_training_data(read_documents(spark, data_dir)).drop("ids")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document."""
    base_kinds = [rule.kind for rule in credentials.RULES if rule.is_base]
    findings = credentials.find_secrets(read_documents(spark, data_dir))
    return findings.select("doc_id", *audit_columns(base_kinds))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and count the other documents within Hamming distance 3."""
    fingerprints = stage(fingerprint_texts(read_documents(spark, data_dir)))
    with_counts = join_aggregate(
        fingerprints, count_neighbours(fingerprints), ["fingerprint"]
    )
    return with_counts.select(
        "doc_id", as_hex("fingerprint").alias("fingerprint"), "n_near"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate PII in each document, training on the labelled spans in ``data_dir``."""
    docs = read_documents(spark, data_dir)
    return build_pii_report(docs, read_labelled_spans(spark, data_dir))


def build_pii_report(docs: DataFrame, labelled_spans: DataFrame) -> DataFrame:
    """Count and locate PII in each document using a tagger trained on ``labelled_spans``."""
    findings = personal_data.find_pii(
        docs, personal_data.fit_pii_tagger(labelled_spans)
    )
    return findings.select("doc_id", *audit_columns(personal_data.BASE_KINDS))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the ``toxic`` labels, excluding held-out documents."""
    return fit_toxicity(
        docs, labels.filter(~held_out()).withColumn("label", col("toxic"))
    )


def fit_balanced_mixture(docs: DataFrame, budget: float, max_rate: float) -> Mixture:
    """Fit sampling rates that jointly flatten the source and language distributions.

    Languages are the soft domains: ``lang`` is only used to train the classifier, so unlabelled
    and multilingual documents are attributed by their content. Each group's target is capped at
    95% of what ``max_rate`` allows, leaving headroom to meet both sets of targets.
    """
    lang_labels = docs.filter(~held_out()).select("doc_id", col("lang").alias("label"))
    model = fit_domain_model(docs, lang_labels)
    weighting = temperature_weights(
        MIX_EXPONENT, max_gain=max(0.95 * max_rate / budget, 1)
    )
    return fit_mixture(docs, model, weighting, None, weighting, budget, max_rate)


def pack_training_data(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed document chunks with their token ids and checksums.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    chunks = pack_documents(docs, path, EOS_TOKEN_ID).withColumn(
        "ids_crc32", crc32("ids")
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
