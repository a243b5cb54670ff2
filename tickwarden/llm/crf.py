"""A linear-chain conditional random field (CRF) that tags spans using token shape features.

States use BIO encoding: 0 is outside any span, and kind k has begin state ``2k + 1`` and inside
state ``2k + 2``. Chains are padded to equal length so that training and decoding can be batched.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickwarden.llm.batches import is_new, ranges
from tickwarden.llm.lexing import Tokens, combine_hashes, tokenize
from tickwarden.llm.training import minimize

_CONTEXT_TOKENS = 3
# Long texts are decoded in chains of _CORE tokens, with _MARGIN tokens of overlap on each side.
_CORE, _MARGIN = 160, 16
_CHAINS_PER_BATCH = 1024
_TRAINING_CHAIN_LENGTH = 64
_FORBIDDEN_SCORE = -1e4
# Bias added to the outside state's score, so tokens with no known features default to outside.
_OUTSIDE_PRIOR = 6.0


class TaggedSpans(NamedTuple):
    """Spans in document order: text index, start and end code point offsets, and kind index."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    kind: np.ndarray


@dataclass(frozen=True)
class SpanTagger:
    """A trained CRF model.

    Attributes:
        kinds: the span labels, sorted.
        features: hashes of the features that have weights.
        weights: a row of zeros for unknown features, then one row of state scores per feature.
        transitions: transition scores, indexed by (from state, to state).
    """

    kinds: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, texts: pa.Array) -> TaggedSpans:
        """Predict the spans in each text using Viterbi decoding."""
        tokens = tokenize(texts)
        features = _lookup_weight_rows(_extract_features(tokens), self.features)
        token_indices, is_core = _build_inference_chains(tokens, len(texts))
        states = np.zeros(len(tokens.text), np.int64)
        for start in range(0, token_indices.shape[1], _CHAINS_PER_BATCH):
            batch = slice(start, start + _CHAINS_PER_BATCH)
            batch_indices, core_mask = token_indices[:, batch], is_core[:, batch]
            scores = np.stack([self._scores(features, row) for row in batch_indices])
            states[batch_indices[core_mask]] = viterbi(scores, self.transitions)[
                core_mask
            ]

        kind = (states - 1) // 2
        is_boundary = is_new(tokens.text) | is_new(kind) | (states % 2 == 1)
        starts = np.flatnonzero(is_boundary & (states > 0))
        ends = np.flatnonzero(np.roll(is_boundary, -1) & (states > 0))
        return TaggedSpans(
            tokens.text[starts], tokens.start[starts], tokens.end[ends], kind[starts]
        )

    def _scores(self, features: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
        """Return (states, chains) emission scores at one position. Padding (-1) must be outside."""
        scores = self.weights.take(features[token_indices].T, axis=0).sum(axis=0)
        scores[:, 0] += _OUTSIDE_PRIOR
        scores[token_indices < 0, 1:] = _FORBIDDEN_SCORE
        return np.ascontiguousarray(scores.T)


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the best state path per chain. ``scores`` has shape (positions, states, chains)."""
    trellis = scores.copy()
    for position in range(1, len(trellis)):
        trellis[position] += (
            trellis[position - 1][:, None] + transitions[:, :, None]
        ).max(axis=0)
    path = np.empty((len(trellis), trellis.shape[2]), np.int64)
    path[-1] = trellis[-1].argmax(axis=0)
    for position in range(len(trellis) - 2, -1, -1):
        path[position] = (
            trellis[position] + transitions[:, path[position + 1]]
        ).argmax(axis=0)
    return path


def marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm on ``scores`` of shape (positions, chains, states).

    Returns the summed log partition functions, the probability of each state at each position, and
    the expected count of each transition.
    """
    max_scores = scores.max(axis=2, keepdims=True)
    exp_scores = np.exp(scores - max_scores)
    exp_transitions = np.exp(transitions)
    forward = exp_scores.copy()
    scales = np.empty_like(max_scores)
    for position in range(len(exp_scores)):
        if position:
            forward[position] *= forward[position - 1] @ exp_transitions
        scales[position] = forward[position].sum(axis=1, keepdims=True)
        forward[position] /= scales[position]
    backward = np.ones_like(exp_scores)
    pair_sums = np.zeros_like(exp_transitions)
    for position in range(len(exp_scores) - 1, 0, -1):
        message = exp_scores[position] * backward[position] / scales[position]
        backward[position - 1] = message @ exp_transitions.T
        pair_sums += forward[position - 1].T @ message
    return (
        float(np.log(scales).sum() + max_scores.sum()),
        forward * backward,
        pair_sums * exp_transitions,
    )


def fit_tagger(
    texts: pa.Array, spans: Sequence[Sequence[Mapping]], l2_penalty: float
) -> SpanTagger:
    """Fit a CRF to each text's spans (``kind``, ``start``, ``end``) by L2-regularised likelihood."""
    kinds = tuple(sorted({span["kind"] for text_spans in spans for span in text_spans}))
    n_states = 1 + 2 * len(kinds)
    tokens = tokenize(texts)
    if not kinds or not len(tokens.text):
        return SpanTagger(
            (), np.zeros(0, np.uint64), np.zeros((1, 1)), np.zeros((1, 1))
        )

    unique_features, counts = np.unique(
        list(_extract_features(tokens)), return_counts=True
    )
    vocab = unique_features[counts > 1]
    token_indices = _build_training_chains(tokens)
    is_token = token_indices >= 0
    features = _lookup_weight_rows(_extract_features(tokens), vocab)[
        token_indices[is_token]
    ].T.copy()
    labels = np.where(
        is_token, _spans_to_states(tokens, spans, kinds)[token_indices], 0
    )
    true_states = np.eye(n_states)[labels[is_token]]
    true_transitions = np.zeros((n_states, n_states))
    np.add.at(true_transitions, (labels[:-1], labels[1:]), 1)
    constraints = _forbidden_transitions(n_states)
    scores = np.full((*token_indices.shape, n_states), _FORBIDDEN_SCORE)
    scores[..., 0] = 0

    def unpack_params(params: np.ndarray) -> list[np.ndarray]:
        return np.split(
            np.append(np.zeros(n_states), params).reshape(-1, n_states), [-n_states]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions, transitions = unpack_params(params)
        token_scores = sum(emissions.take(row, axis=0) for row in features)
        token_scores[:, 0] += _OUTSIDE_PRIOR
        scores[is_token] = token_scores
        log_z, state_probs, expected_transitions = marginals(
            scores, transitions + constraints
        )
        residuals = state_probs[is_token] - true_states
        # Most residuals quickly approach zero, and skipping them makes the gradient much cheaper.
        token, state = np.nonzero(np.abs(residuals) > 1e-6)
        flat_indices = (features[:, token] * n_states + state).ravel()
        emission_grad = np.bincount(
            flat_indices,
            np.tile(residuals[token, state], len(features)),
            emissions.size,
        )
        loss = (
            log_z
            - (token_scores * true_states).sum()
            - (transitions * true_transitions).sum()
        )
        gradient = np.append(
            emission_grad[n_states:], expected_transitions - true_transitions
        )
        return loss + l2_penalty / 2 * (params @ params), gradient + l2_penalty * params

    initial_params = np.zeros((len(vocab) + n_states) * n_states)
    weights, transitions = unpack_params(
        minimize(objective, initial_params, max_steps=45)
    )
    keep_mask = np.abs(weights[1:]).max(axis=1) > 0.01
    weights = weights[np.append(True, keep_mask)].astype(np.float32)
    return SpanTagger(
        kinds, vocab[keep_mask], weights, (transitions + constraints).astype(np.float32)
    )


def _extract_features(tokens: Tokens) -> Iterator[np.ndarray]:
    """Yield per-token hashes for each feature template: shapes, context words and repetition."""
    positions = np.arange(len(tokens.text)) + _CONTEXT_TOKENS * (tokens.text + 1)

    def build_context(values: np.ndarray) -> dict[int, np.ndarray]:
        padded = np.zeros(positions.max(initial=0) + _CONTEXT_TOKENS + 1, np.uint64)
        padded[positions] = values
        return {
            shift: padded[positions + shift]
            for shift in range(-_CONTEXT_TOKENS, _CONTEXT_TOKENS + 1)
        }

    shape = build_context(2 * tokens.shape + tokens.spaced)
    word = build_context(tokens.word)

    def encode_shape_ngram(first: int, last: int) -> np.ndarray:
        shifts = range(first, last + 1)
        return sum(shape[shift] << np.uint64(10 * (shift - first)) for shift in shifts)

    is_repeat = (word[0] == word[-1]) | (word[0] == word[-3]) & (word[-1] == word[2])
    templates = [
        2 * tokens.shape + is_repeat,
        encode_shape_ngram(-1, 0),
        encode_shape_ngram(0, 1),
        encode_shape_ngram(-1, 1),
        encode_shape_ngram(-3, 0),
        encode_shape_ngram(0, 3),
        word[0],
        *(word[shift] + tokens.shape.view(np.uint64) for shift in (-3, -2, -1, 1, 2)),
    ]
    return (combine_hashes(values, idx) for idx, values in enumerate(templates))


def _lookup_weight_rows(
    features: Iterable[np.ndarray], vocab: np.ndarray
) -> np.ndarray:
    """Return each feature's weight row index (0 if unknown), with shape (tokens, templates)."""
    indices = [
        pc.index_in(hashes, pa.array(vocab)).fill_null(-1) for hashes in features
    ]
    return np.stack([idx.to_numpy() for idx in indices], axis=1) + 1


def _build_training_chains(tokens: Tokens) -> np.ndarray:
    """Pack all token indices into a (positions, chains) array, with padding (-1) between texts."""
    positions = np.arange(len(tokens.text)) + tokens.text + 1
    token_indices = np.full(
        ((positions[-1] + 1) // _TRAINING_CHAIN_LENGTH + 1, _TRAINING_CHAIN_LENGTH), -1
    )
    token_indices.flat[positions] = np.arange(len(positions))
    return token_indices.T


def _build_inference_chains(
    tokens: Tokens, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (positions, chains) token indices, padded with -1, and a mask of non-margin tokens."""
    bounds = np.searchsorted(tokens.text, np.arange(n_texts + 1))
    counts = -(-np.diff(bounds) // _CORE)
    start = np.repeat(bounds[:-1], counts)
    stop = np.repeat(bounds[1:], counts)
    offsets = np.arange(-_MARGIN, _CORE + _MARGIN)[:, None]
    token_indices = start + _CORE * ranges(np.zeros_like(counts), counts) + offsets
    is_token = (start <= token_indices) & (token_indices < stop)
    return np.where(is_token, token_indices, -1), is_token & (0 <= offsets) & (
        offsets < _CORE
    )


def _spans_to_states(
    tokens: Tokens, spans: Sequence[Sequence[Mapping]], kinds: Sequence[str]
) -> np.ndarray:
    states = np.zeros(len(tokens.text), np.int64)
    bounds = np.searchsorted(tokens.text, np.arange(len(spans) + 1))
    for text_start, text_end, text_spans in zip(bounds, bounds[1:], spans):
        token_starts = tokens.start[text_start:text_end]
        for span in text_spans:
            start, end = text_start + np.searchsorted(
                token_starts, [span["start"], span["end"]]
            )
            if start < end and not states[start:end].any():
                states[start:end] = 2 * kinds.index(span["kind"]) + 2
                states[start] -= 1
    return states


def _forbidden_transitions(n_states: int) -> np.ndarray:
    """Return transition penalties so an inside state can only follow a state of the same kind."""
    states = np.arange(n_states)
    kind = (states - 1) // 2
    is_inside = (states > 0) & (states % 2 == 0)
    return _FORBIDDEN_SCORE * (is_inside & (kind[:, None] != kind))
