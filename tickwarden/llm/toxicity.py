"""Toxicity scoring by multiple-instance learning: a document is toxic if any of its sentences is.

Only documents have labels. A sentence's probability comes from the weights of the cues in it
(words and word stems), and a noisy-or combines the sentences:

    P(document) = 1 - (1 - leak) * product(1 - P(sentence))

Fitting attributes each label to the sentences that explain it, so the model can report them.
A sentence without cues has probability 0, so length alone never makes a document toxic.
"""

from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickwarden.llm.batches import (
    annotate,
    group_into_struct_lists,
    is_new,
    iter_slices,
)
from tickwarden.llm.lexing import Tokens, punctuation_shapes, combine_hashes, tokenize
from tickwarden.llm.tables import unique_column_name
from tickwarden.llm.training import (
    SampleLimit,
    collect_examples,
    sample_labelled_texts,
    minimize,
    sigmoid,
)

SENTENCE_SCHEMA = "struct<start: long, end: long, score: double>"
SCORES_SCHEMA = f"score double, predicted int, offending array<{SENTENCE_SCHEMA}>"
DEFAULT_SAMPLE_LIMIT = SampleLimit(max_rows=12_000, max_bytes=32 << 20)

_SENTENCE_ENDS = punctuation_shapes(".!?\n")
_SENTENCE_BIAS = -3.0
_LEAK_PRIOR = -4.0
_STEM_LENGTHS = (4, 5, 6, 7)
_TRUSTED_WEIGHT = 1.5
_PRIOR_STRENGTH = 0.1
_L1_PENALTY = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Cue hashes, their positive weights, and the baseline hazard of a document with no cues."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def describe(self, texts: pa.Array, threshold: float) -> dict[str, Any]:
        """Score a batch of texts and return the columns of ``SCORES_SCHEMA``."""
        tokens = tokenize(texts)
        sentence_starts = _sentence_starts(tokens)
        sentence_idx, cue_idx = _cues_by_sentence(tokens, sentence_starts, self.cues)
        hazard = _hazard(
            np.bincount(sentence_idx, self.weights[cue_idx], len(sentence_starts))
        )
        text_idx = tokens.text[sentence_starts]
        score = -np.expm1(-self.leak - np.bincount(text_idx, hazard, len(texts)))

        sentence_prob = -np.expm1(-hazard)
        max_prob = np.zeros(len(texts))
        np.maximum.at(max_prob, text_idx, sentence_prob)
        is_candidate = (sentence_prob > 0) & (
            sentence_prob >= np.minimum(threshold, max_prob[text_idx])
        )
        flagged = np.flatnonzero(is_candidate & (score >= threshold)[text_idx])
        last_tokens = np.append(sentence_starts[1:], len(tokens.text))[flagged] - 1
        offending = group_into_struct_lists(
            text_idx[flagged],
            len(texts),
            start=tokens.start[sentence_starts[flagged]],
            end=tokens.end[last_tokens],
            score=sentence_prob[flagged],
        )
        return {
            "score": score,
            "predicted": (score >= threshold) * 1,
            "offending": offending,
        }


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit = DEFAULT_SAMPLE_LIMIT
) -> ToxicityModel:
    """Fit a toxicity model on a sample of ``labels`` (doc_id, label 0 or 1), capped by ``limit``.

    Without toxic examples, the model has no cues and classifies nothing as toxic.
    """
    examples = collect_examples(sample_labelled_texts(docs, labels, limit), limit)
    return fit_noisy_or(examples.texts, examples.labels.to_numpy() > 0)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, ``predicted`` and the ``offending`` sentences to every row.

    Sentences are listed for toxic documents only: those that reach the threshold on their own, or
    else the highest-scoring one, as code point offsets with exclusive ends. The text is the only
    input, so duplicate rows get the same score, and a null or empty text gets the leak probability.
    The new columns replace any of the same name.
    """
    return annotate(docs, lambda texts: model.describe(texts, threshold), SCORES_SCHEMA)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below the threshold, with their columns unchanged."""
    score_col = unique_column_name(docs, "toxicity")
    scored = annotate(
        docs,
        lambda texts: {score_col: model.describe(texts, threshold)["score"]},
        f"{score_col} double",
    )
    return scored.filter(col(score_col) < threshold).drop(score_col)


def fit_noisy_or(texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
    """Maximise the penalised likelihood of the document labels.

    Weights are parameterised as squares, which keeps them positive. A cue whose association with the
    label may be spurious gets an L1 penalty. A high-confidence cue is instead regularised towards a
    substantial weight, so it is retained even if other cues already explain the same documents.
    """
    cues, confidence = _select_candidate_cues(texts, is_toxic)
    if not len(cues):
        return ToxicityModel(cues, np.zeros(0), float(np.exp(_LEAK_PRIOR)))
    sentence_idx, cue_idx, text_idx = _build_sentence_bags(texts, cues)
    l1_penalty = _L1_PENALTY * (1 - confidence)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights = params[:-1]
        leak = np.logaddexp(0, params[-1])
        leak_delta = params[-1] - _LEAK_PRIOR
        weight_sums = np.bincount(
            sentence_idx, sqrt_weights[cue_idx] ** 2, len(text_idx)
        )
        hazard = leak + np.bincount(text_idx, _hazard(weight_sums), len(is_toxic))
        doc_prob = -np.expm1(-hazard)
        loss = np.where(is_toxic, -np.log(doc_prob), hazard).sum()
        hazard_grad = np.where(is_toxic, 1 - 1 / doc_prob, 1)
        sentence_grad = hazard_grad[text_idx] * sigmoid(weight_sums + _SENTENCE_BIAS)
        weight_delta = sqrt_weights**2 - _TRUSTED_WEIGHT * confidence
        weight_grad = np.bincount(cue_idx, sentence_grad[sentence_idx], len(cues))
        weight_grad += l1_penalty + _PRIOR_STRENGTH * weight_delta
        leak_grad = hazard_grad.sum() * sigmoid(params[-1]) + leak_delta
        penalty = (
            l1_penalty @ sqrt_weights**2
            + (_PRIOR_STRENGTH * (weight_delta @ weight_delta) + leak_delta**2) / 2
        )
        return loss + penalty, np.append(2 * sqrt_weights * weight_grad, leak_grad)

    fitted = minimize(
        objective, np.append(np.ones(len(cues)), _LEAK_PRIOR), max_steps=300
    )
    weights = fitted[:-1] ** 2
    is_active = weights > 1e-2
    return ToxicityModel(
        cues[is_active], weights[is_active], float(np.logaddexp(0, fitted[-1]))
    )


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Compute -log(1 - P(sentence)) from each sentence's summed cue weights."""
    return np.logaddexp(0, weight_sums + _SENTENCE_BIAS) - np.logaddexp(
        0, _SENTENCE_BIAS
    )


def _sentence_starts(tokens: Tokens) -> np.ndarray:
    is_terminator = np.isin(tokens.shape, _SENTENCE_ENDS)
    return np.flatnonzero(
        is_new(tokens.text) | (np.roll(is_terminator, 1) & ~is_terminator)
    )


def _hash_words_and_stems(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of token indices and hashes for every word and its stems."""
    words = np.arange(len(tokens.word)), tokens.word
    return tuple(map(np.concatenate, zip(words, *map(tokens.stems, _STEM_LENGTHS))))


def _cues_by_sentence(
    tokens: Tokens, sentence_starts: np.ndarray, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (sentence, cue) index pairs, so a cue counts once per sentence."""
    token_idx, hashes = _hash_words_and_stems(tokens)
    cue_idx = pc.index_in(hashes, pa.array(cues)).fill_null(-1).to_numpy()
    matches = np.flatnonzero(cue_idx >= 0)
    sentence_idx = np.searchsorted(sentence_starts, token_idx[matches], "right") - 1
    return np.divmod(
        np.unique(sentence_idx * (len(cues) + 1) + cue_idx[matches]), len(cues) + 1
    )


def _build_sentence_bags(
    texts: pa.Array, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all (sentence, cue) index pairs, and the text index of each sentence with a cue."""
    parts, n_sentences, n_texts = [], 0, 0
    for batch in iter_slices(texts):
        tokens = tokenize(batch)
        sentence_starts = _sentence_starts(tokens)
        sentence_idx, cue_idx = _cues_by_sentence(tokens, sentence_starts, cues)
        matched, sentence_idx = np.unique(sentence_idx, return_inverse=True)
        parts.append(
            (
                sentence_idx + n_sentences,
                cue_idx,
                tokens.text[sentence_starts[matched]] + n_texts,
            )
        )
        n_sentences = n_sentences + len(matched)
        n_texts = n_texts + len(batch)
    return tuple(map(np.concatenate, zip(*parts)))


def _select_candidate_cues(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select words and stems overrepresented in toxic documents, with a confidence for each.

    Confidence approaches 1 if the G statistic is significant after correcting for multiple testing,
    and almost no clean documents contain the cue.
    """
    n_toxic = int(is_toxic.sum())
    n_clean = int((~is_toxic).sum())
    if not n_toxic or not n_clean:
        return np.zeros(0, np.uint64), np.zeros(0)
    cues, toxic_counts = np.unique(
        _distinct_terms_per_text(texts.filter(is_toxic)), return_counts=True
    )
    clean_terms = _distinct_terms_per_text(texts.filter(~is_toxic))
    clean_terms.sort()
    clean_counts = np.searchsorted(clean_terms, cues, "right") - np.searchsorted(
        clean_terms, cues
    )

    observed = np.stack(
        [toxic_counts, n_toxic - toxic_counts, clean_counts, n_clean - clean_counts]
    )
    rate = (toxic_counts + clean_counts) / len(is_toxic)
    expected = np.stack(
        [size * prob for size in (n_toxic, n_clean) for prob in (rate, 1 - rate)]
    )
    g_statistic = 2 * (
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=0)
    is_selected = (g_statistic >= 8) & (
        toxic_counts / n_toxic >= 4 * clean_counts / n_clean
    )
    confidence = (
        sigmoid(g_statistic / 2 - np.log(len(cues)))
        * (toxic_counts / (toxic_counts + clean_counts)) ** 4
    )
    return cues[is_selected], confidence[is_selected]


def _distinct_terms_per_text(texts: pa.Array) -> np.ndarray:
    term_hashes = []
    for batch in iter_slices(texts):
        tokens = tokenize(batch)
        token_idx, hashes = _hash_words_and_stems(tokens)
        dedup_keys = combine_hashes(hashes, tokens.text[token_idx])
        order = np.argsort(dedup_keys)
        term_hashes.append(hashes[order[is_new(dedup_keys[order])]])
    return np.concatenate(term_hashes)
