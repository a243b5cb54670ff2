"""Document quality scoring by ordinal regression with a cumulative logistic link.

One weight vector over hashed text features gives a latent score, and ordered thresholds divide it
into grades: ``P(grade >= k) = sigmoid(latent_score - threshold[k - 1])``. The tail probabilities
are therefore monotonic, and rare grades benefit from the shared weights.
"""

from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickwarden.llm.batches import annotate
from tickwarden.llm.features import Features, extract_text_features, expand_weights
from tickwarden.llm.training import (
    SampleLimit,
    collect_examples,
    sample_labelled_texts,
    minimize,
    sigmoid,
)

GRADES_SCHEMA = "expected_grade double, score double, keep boolean"


@dataclass(frozen=True)
class OrdinalModel:
    """Shared feature weights and increasing thresholds between consecutive grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade >= k)`` with one row per text and one column for each k from 1."""
        return sigmoid(
            extract_text_features(texts).times(self.weights)[:, None] - self.thresholds
        )


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    limit: SampleLimit = SampleLimit(),
    l2_penalty: float = 0.01,
) -> OrdinalModel:
    """Fit a quality model on a sample of ``ratings`` (doc_id, label), capped by ``limit``.

    Grades range from 0 (worst) to ``n_grades - 1``; other labels are ignored. With no ratings,
    all grades are equally likely for every text.
    """
    if n_grades < 2:
        raise ValueError("An ordinal scale needs at least two grades.")
    valid_ratings = ratings.filter(col("label").between(0, n_grades - 1))
    examples = collect_examples(
        sample_labelled_texts(docs, valid_ratings, limit), limit
    )
    grades = examples.labels.to_numpy()
    return fit_cumulative_link(
        extract_text_features(examples.texts), grades, n_grades, l2_penalty
    )


def grade_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``score = P(grade >= min_grade)`` and ``keep`` to every row.

    ``keep`` is true if the score is at least ``min_probability``. The text is the only input, so
    duplicate rows get the same grade; a null or empty text has a latent score of 0. The new
    columns replace any of the same name.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must lie between 1 and {len(model.thresholds)}.")

    def score_batch(texts: pa.Array) -> dict[str, Any]:
        tail_probs = model.tails(texts)
        score = tail_probs[:, min_grade - 1]
        return {
            "expected_grade": tail_probs.sum(1),
            "score": score,
            "keep": score >= min_probability,
        }

    return annotate(docs, score_batch, GRADES_SCHEMA)


def fit_cumulative_link(
    features: Features, grades: np.ndarray, n_grades: int, l2_penalty: float
) -> OrdinalModel:
    """Maximise the ridge-penalised likelihood of the grades.

    The thresholds are parameterised as a first value and positive gaps, which keeps them ordered.
    One featureless pseudo-example per grade keeps them finite when a grade never occurs.
    """
    grades = np.append(grades, np.arange(n_grades))
    features, columns = features.narrowed()
    n_weights = features.width

    def unpack_params(params: np.ndarray) -> OrdinalModel:
        gaps = np.logaddexp(0, params[n_weights + 1 :])
        return OrdinalModel(params[:n_weights], np.cumsum([params[n_weights], *gaps]))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack_params(params)
        latent_score = np.append(features.times(model.weights), np.zeros(n_grades))
        cutpoints = np.array([-np.inf, *model.thresholds, np.inf])
        p_ge = sigmoid(latent_score - cutpoints[grades])
        p_gt = sigmoid(latent_score - cutpoints[grades + 1])
        likelihood = np.maximum(p_ge - p_gt, 1e-12)
        lower_grad = p_ge * (1 - p_ge) / likelihood
        upper_grad = p_gt * (1 - p_gt) / likelihood

        weight_grad = (
            features.pulled_back(upper_grad - lower_grad) + l2_penalty * model.weights
        )
        threshold_grad = (
            np.bincount(grades, lower_grad)[1:] - np.bincount(grades, upper_grad)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * [
            1,
            *sigmoid(params[n_weights + 1 :]),
        ]
        loss = -np.log(likelihood).sum() + l2_penalty / 2 * (
            model.weights @ model.weights
        )
        return loss, np.append(weight_grad, gap_grad)

    fitted = unpack_params(
        minimize(objective, np.zeros(n_weights + n_grades - 1), max_steps=80)
    )
    return OrdinalModel(expand_weights(fitted.weights, columns), fitted.thresholds)
