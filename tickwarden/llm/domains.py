"""Soft domain classification using multinomial logistic regression on hashed text features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from tickwarden.llm.features import Features, extract_text_features, expand_weights
from tickwarden.llm.tables import text_or_empty
from tickwarden.llm.training import SampleLimit, minimize, softmax
from tickwarden.operators.frames import top_n_per_key
from tickwarden.storage.scratch import stage, temporary_stages

DEFAULT_SAMPLE_LIMIT = SampleLimit(max_rows=2_000, max_bytes=4 << 20)


@dataclass(frozen=True)
class DomainModel:
    """Linear domain classifier with one weight vector and one bias per domain."""

    domains: tuple[str, ...]
    weights: np.ndarray
    biases: np.ndarray

    def posteriors(self, features: Features) -> np.ndarray:
        """Return ``P(domain | text)`` with one row per text and one column per domain."""
        if not self.domains:
            return np.zeros((len(features.n_words), 0))
        return softmax(
            np.stack([features.times(row) for row in self.weights], 1) + self.biases
        )


def fit_domain_model(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str] | None = None,
    sample_limit: SampleLimit = DEFAULT_SAMPLE_LIMIT,
    l2_penalty: float = 0.02,
) -> DomainModel:
    """Fit a domain classifier on a sample of ``labels`` (doc_id, label) capped by ``sample_limit``.

    Each distinct label is a domain unless ``domains`` lists them explicitly. The sample is
    stratified by domain and weighted to match the full label counts. With no training examples,
    the model predicts a uniform distribution.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    if domains is not None:
        valid_labels = valid_labels.filter(col("label").isin(list(domains)))
    with temporary_stages(docs.sparkSession):
        valid_labels = stage(
            valid_labels.distinct().join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        label_counts = dict(valid_labels.groupBy("label").count().collect())
        examples = _stratified_sample(docs, valid_labels, label_counts, sample_limit)
    names = tuple(sorted(label_counts) if domains is None else domains)
    label_ids = np.array(
        [names.index(label) for label in examples["label"].to_pylist()], int
    )

    # Only features present in multiple texts are fitted, so duplicate a domain's only example.
    rows = np.repeat(
        np.arange(len(label_ids)), 1 + (np.bincount(label_ids)[label_ids] == 1)
    )
    features, columns = extract_text_features(
        examples["text"].combine_chunks().take(rows)
    ).narrowed()
    one_hot = np.eye(len(names))[label_ids[rows]]
    raw_weights = one_hot @ (
        [label_counts.get(name, 0) for name in names] / np.maximum(one_hot.sum(0), 1)
    )
    sample_weights = raw_weights[:, None] / raw_weights.min(initial=np.inf)
    shape = len(names), features.width + 1

    def unpack_model(params: np.ndarray) -> DomainModel:
        matrix = params.reshape(shape)
        return DomainModel(names, matrix[:, :-1], matrix[:, -1])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        probs = unpack_model(params).posteriors(features)
        residuals = sample_weights * (probs - one_hot)
        grads = [
            np.append(features.pulled_back(residual), residual.sum())
            for residual in residuals.T
        ]
        loss = -(sample_weights * one_hot * np.log(np.maximum(probs, 1e-300))).sum()
        return (
            loss + l2_penalty / 2 * (params @ params),
            np.ravel(grads) + l2_penalty * params,
        )

    # Convergence takes more iterations when there are many imbalanced domains.
    max_steps = min(max(4 * len(names), 25), 100)
    fitted = unpack_model(
        minimize(objective, np.zeros(shape).ravel(), max_steps, memory=4)
    )
    return DomainModel(
        names, expand_weights(fitted.weights, columns), fitted.biases.copy()
    )


def _stratified_sample(
    docs: DataFrame, labels: DataFrame, label_counts: dict[str, int], limit: SampleLimit
) -> pa.Table:
    """Sample full texts with their ``label``, round-robin across domains in hash order.

    Each domain is capped at half of the row limit. Its first example is always included, even if
    that exceeds the limit; otherwise, texts over a quarter of ``limit.max_bytes`` are skipped.
    """
    max_rows = max(limit.max_rows, len(label_counts))
    max_per_label = max(limit.max_rows // 2, 1)
    # Only a large domain's lowest hashes can be sampled; avoid shuffling the rest to one task.
    counts = labels.groupBy("label").count()
    unit_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = labels.join(broadcast(counts), "label").filter(
        unit_hash * col("count") <= max_rows + 50
    )
    ranked = top_n_per_key(
        candidates, ["label"], [unit_hash, col("doc_id")], max_per_label, "turn"
    )
    sampled_labels = (
        ranked.orderBy("turn", "label").limit(max_rows).select("doc_id", "label")
    )
    rows = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    rows = rows.select(
        make_valid_utf8(text_or_empty()).alias("text"), "label"
    ).distinct()
    row_hash = xxhash64("text", "label")
    size = octet_length("text")
    rows = stage(rows.withColumns({"draw": row_hash, "size": size}))

    is_long = col("size") > limit.max_bytes // 4
    reranked = top_n_per_key(
        rows.drop("text"), ["label"], [is_long, col("draw")], max_per_label, "turn"
    )
    reranked = reranked.filter(~is_long | (col("turn") == 1))
    top_rows = reranked.orderBy("turn", "draw").limit(max_rows).toArrow()
    within_limit = np.cumsum(top_rows["size"].to_numpy()) <= limit.max_bytes
    selected = pa.table(
        {
            "draw": top_rows["draw"].to_numpy()[
                within_limit | (top_rows["turn"].to_numpy() == 1)
            ]
        }
    )
    rows = rows.join(
        broadcast(docs.sparkSession.createDataFrame(selected)), "draw", "left_semi"
    )
    return rows.toArrow().sort_by("draw")
