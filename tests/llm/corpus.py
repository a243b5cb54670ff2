"""Builders for synthetic test corpora."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwarden.llm.tables import DOCUMENTS_SCHEMA

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    annotation bucket bytes copies count draw fingerprint found ids kept key label n_tokens origin
    posteriors rank rate redacted removed score shard spans start stretches text_hash tie toxicity
""".split()


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ba ko mi nu re ta lo vi"
) -> str:
    """Generate sentences of random words built from the given syllables."""
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]
    sentences = [" ".join(words[i : i + 9]).capitalize() for i in range(0, n_words, 9)]
    return ". ".join(sentences) + "."


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang, source) tuples."""
    records = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    schema = to_arrow_schema(StructType.fromDDL(DOCUMENTS_SCHEMA))
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, schema))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return table(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


def labels(spark: SparkSession, values: Iterable[int | None]) -> DataFrame:
    """Create a (doc_id, label) DataFrame, with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, label int")


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and huge texts, duplicate rows and IDs."""
    rng = random.Random(0)
    repeated_text = generate_text(rng, 120)
    other_text = generate_text(rng, 120)
    return [
        (1, repeated_text, "en", "web"),
        (1, repeated_text, "en", "web"),
        (1, other_text, "de", "web"),
        (2, repeated_text, None, None),
        (None, generate_text(rng, 120), "en", "books"),
        (None, None, None, None),
        (3, None, "en", "web"),
        (4, "", "de", "books"),
        (5, " \n\t", "en", "web"),
        (-6, "\0 ünï 😀 中文。", "de", "web"),
        (2**62, generate_text(rng, 120_000), "en", "books"),
        (8, "z" * 300_000, "en", "web"),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names may conflict with those the operators use."""
    special_cols = {"a.b": create_map(lit(1), lit(2)), "_KEY": lit(0)}
    return docs.withColumns(
        {**dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")), **special_cols}
    )


def id_counts(rows: Iterable[tuple]) -> Counter:
    """Count the occurrences of each value in the first column."""
    return Counter(row[0] for row in rows)


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [value for _, value in sorted(df.select("doc_id", column).collect())]
