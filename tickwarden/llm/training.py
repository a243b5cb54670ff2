"""Shared classifier training utilities: bounded sampling of labelled texts and an optimiser."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from tickwarden.llm.tables import text_or_empty
from tickwarden.storage.scratch import stage, temporary_stages

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

# Parameters are log odds, so a larger step in any one of them would only cause overflow.
_MAX_STEP_SIZE = 5.0


@dataclass(frozen=True)
class SampleLimit:
    """Maximum row count and total text size in bytes of a training sample."""

    max_rows: int = 8_000
    max_bytes: int = 16 << 20


class TrainingExamples(NamedTuple):
    """Labelled texts collected to the driver for model fitting."""

    texts: pa.Array
    labels: pa.Array


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit
) -> DataFrame:
    """Return ``text`` and ``label`` for a pseudo-random sample of (doc_id, label) rows.

    Rows of ``labels`` with a null in either column are dropped, and a document yields one example
    per distinct label. At most ``limit.max_rows`` labels are broadcast, so no text is shuffled.
    """
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    sampled = valid_labels.orderBy(xxhash64("doc_id"), "label").limit(limit.max_rows)
    return (
        docs.select("doc_id", "text").join(broadcast(sampled), "doc_id").drop("doc_id")
    )


def collect_examples(labelled: DataFrame, limit: SampleLimit) -> TrainingExamples:
    """Collect distinct (text, label) rows in hash order, up to the row and byte limits.

    The sample is independent of partitioning. Texts are never truncated: any text larger than a
    quarter of ``limit.max_bytes`` is skipped.
    """
    df = labelled.select(make_valid_utf8(text_or_empty()).alias("text"), "label")
    df = df.withColumns(
        {"draw": xxhash64("text", "label"), "size": octet_length("text")}
    )
    with temporary_stages(labelled.sparkSession):
        df = stage(df.filter(col("size") <= limit.max_bytes // 4).distinct())
        head = df.select("draw", "size").orderBy("draw").limit(limit.max_rows).toArrow()
        count = np.searchsorted(
            np.cumsum(head["size"].to_numpy()), limit.max_bytes, "right"
        )
        in_sample = (
            col("draw") <= head["draw"][count - 1].as_py() if count else lit(False)
        )
        table = df.filter(in_sample).toArrow().sort_by("draw")
    return TrainingExamples(
        table["text"].combine_chunks(), table["label"].combine_chunks()
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert scores to probabilities along the last axis."""
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)


def minimize(
    objective: Objective, initial_params: np.ndarray, max_steps: int, memory: int = 8
) -> np.ndarray:
    """Minimise a smooth function with L-BFGS. ``objective`` returns its value and gradient."""
    params = initial_params
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=memory)
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, history)
        step /= max(np.abs(step).max(initial=0) / _MAX_STEP_SIZE, 1)
        for _ in range(30):
            next_loss, next_gradient = objective(params + step)
            if next_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            break
        grad_diff = next_gradient - gradient
        if (curvature := step @ grad_diff) > 1e-12:
            history.append((step, grad_diff, curvature))
        improvement = loss - next_loss
        params = params + step
        loss = next_loss
        gradient = next_gradient
        if improvement <= 1e-7 * max(abs(loss), 1):
            break
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_diff
    _, grad_diff, curvature = history[-1]
    direction *= curvature / (grad_diff @ grad_diff)
    for (step, grad_diff, curvature), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / curvature) * step
    return direction
