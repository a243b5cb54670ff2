"""Document-level feature hashing for the linear classifiers."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickwarden.llm.batches import is_new, run_starts, iter_slices
from tickwarden.llm.lexing import (
    FIRST_PUNCTUATION_SHAPE,
    combine_hashes,
    hash_to_index,
    tokenize,
)

FEATURE_BITS = 18


class Features(NamedTuple):
    """Sparse COO matrix with one row per text and ``width`` columns, plus per-text word counts."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    n_words: np.ndarray
    width: int = 1 << FEATURE_BITS

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each text's features with ``weights``."""
        return np.bincount(
            self.row, weights[self.column] * self.value, len(self.n_words)
        )

    def pulled_back(self, output_grads: np.ndarray) -> np.ndarray:
        """Backpropagate gradients from the output of ``times`` to the weights."""
        return np.bincount(self.column, output_grads[self.row] * self.value, self.width)

    def narrowed(self) -> tuple["Features", np.ndarray]:
        """Return the features present in multiple texts, for fitting, and their column indices."""
        is_shared = np.bincount(self.column, minlength=self.width) > 1
        mask = is_shared[self.column]
        columns = np.flatnonzero(is_shared)
        column = (np.cumsum(is_shared) - 1)[self.column[mask]]
        pruned = Features(
            self.row[mask], column, self.value[mask], self.n_words, len(columns)
        )
        return pruned, columns


def expand_weights(weights: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Expand weights fitted on pruned features to the full feature space, filling with zeros."""
    expanded = np.zeros((*weights.shape[:-1], 1 << FEATURE_BITS), np.float32)
    expanded[..., columns] = weights
    return expanded


def extract_text_features(texts: pa.Array) -> Features:
    """Extract length-normalized vocabulary and style features from each text.

    Each token contributes a word feature and a style feature, which combines its shape, the
    previous token's shape and whether it repeats that token. Each value is the square root of the
    feature's count divided by the text's token count.
    """
    return _concat_features(
        [_extract_slice_features(batch) for batch in iter_slices(texts)]
        or [_extract_slice_features(texts)]
    )


def _extract_slice_features(texts: pa.Array) -> Features:
    tokens = tokenize(texts)
    has_previous = ~is_new(tokens.text)
    style = combine_hashes(
        tokens.shape,
        np.roll(tokens.shape, 1) * has_previous,
        ~is_new(tokens.word) & has_previous,
    )
    row_offsets = tokens.text << FEATURE_BITS
    flat_indices = (
        row_offsets + hash_to_index(np.stack([tokens.word, style]), FEATURE_BITS)
    ).ravel()
    flat_indices.sort()
    starts = run_starts(flat_indices)
    row, column = np.divmod(flat_indices[starts], 1 << FEATURE_BITS)
    frequency = (
        np.diff(starts, append=len(flat_indices)) / np.bincount(tokens.text)[row]
    )
    n_words = np.bincount(
        tokens.text[tokens.shape < FIRST_PUNCTUATION_SHAPE], minlength=len(texts)
    )
    return Features(row, column, np.sqrt(frequency), n_words)


def _concat_features(parts: Sequence[Features]) -> Features:
    row_offsets = np.cumsum([0, *(len(part.n_words) for part in parts)])
    shifted = [
        (part.row + offset, part.column, part.value, part.n_words)
        for part, offset in zip(parts, row_offsets)
    ]
    return Features(*map(np.concatenate, zip(*shifted)))
