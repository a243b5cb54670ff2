"""Corpus table schemas and readers, and shared expressions for reading and identifying rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
LABELLED_SPANS_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels (0, 1 or null) for a subset of the documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table."""
    return spark.read.schema(EMBEDDINGS_SCHEMA).parquet(
        f"{data_dir}/embeddings.parquet"
    )


def read_labelled_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read example texts with labelled PII spans, as code point offsets with exclusive ends."""
    return spark.read.schema(LABELLED_SPANS_SCHEMA).parquet(
        f"{data_dir}/labelled_spans.parquet"
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def held_out() -> Column:
    """Return whether the row is in the 20% of ids held out from training. False for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def row_key() -> Column:
    """Return a non-null join key shared only by rows with the same id and text.

    Unlike a generated row number, it is deterministic across scans and retries.
    """
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``docs`` with ``findings``, which must be unique on ``key``.

    The added columns are null for unmatched rows, and replace columns of the same name. The texts
    are shuffled only if a downstream step reads them.
    """
    key_col = unique_column_name(docs, "key")
    findings_col = unique_column_name(docs, "found")
    value_cols = [name for name in findings.columns if name != "key"]
    # Wrapping the key in a struct stops Spark from reusing the partitioning of the findings. Both
    # sides then come straight from a shuffle, so AQE can split partitions skewed by duplicate rows.
    packed = findings.select(
        struct("key").alias(key_col), struct(*value_cols).alias(findings_col)
    )
    joined = docs.withColumn(key_col, struct(row_key().alias("key"))).join(
        packed, key_col, "left"
    )
    return joined.withColumns(
        {name: col(findings_col)[name] for name in value_cols}
    ).drop(key_col, findings_col)
