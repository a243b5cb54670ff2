"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
corpus tables. All but the last return documents. Input may be empty or contain duplicate rows and
nulls in any column. Extra columns pass through unchanged until the packing stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tickwarden.llm.credentials import redact_secrets
from tickwarden.llm.jobs import (
    fit_balanced_mixture,
    train_toxicity_model,
    pack_training_data,
)
from tickwarden.llm.mixing import resample
from tickwarden.llm.near_duplicates import drop_near_duplicates
from tickwarden.llm.tables import read_documents, read_labels
from tickwarden.llm.toxicity import drop_toxic
from tickwarden.storage.scratch import stage_result

REDACTION_PLACEHOLDER = "[REDACTED]"
TOKEN_BUDGET = 0.8


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``.

    ``docs`` need not include the training data, so this works on new batches. Empty texts are kept.
    """
    model = train_toxicity_model(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``. No rows are dropped."""
    redacted_df = redact_secrets(docs, placeholder=REDACTION_PLACEHOLDER)
    is_redacted = col("text").contains(REDACTION_PLACEHOLDER)
    n_chars = when(is_redacted, length("text")).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources and languages, without replacement to avoid new duplicates."""
    return resample(docs, fit_balanced_mixture(docs, budget=TOKEN_BUDGET, max_rate=1.0))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every document and return the packed sequence segments with their IDs."""
    return pack_training_data(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_dedup", deduplicate),
    ("secret_scan", hide_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet for the next.

    Once a stage's output is written, its intermediate tables and the previous output are deleted,
    so the scratch directory never holds more than two copies of the corpus.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_documents(spark, sf_dir)
        _, transform = STAGES[n_stages - 1]
        return stage_result(
            spark, lambda: transform(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
