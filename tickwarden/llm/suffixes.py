"""NumPy kernels for substring deduplication. A *window* is a fixed-length substring."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from tickwarden.llm.batches import is_new, ranges, run_starts

_BLOCK_BYTES = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15
_INITIAL_GRAM_LENGTH = 8
_BYTES_PER_ITERATION = 64
_COMPARED_BYTES = 1 << 19


class Pieces(NamedTuple):
    """Runs of consecutive windows with the same minimizer (lowest-hash q-gram).

    Attributes:
        text, start, n_windows: the text index, the first window's offset, and the window count.
        bucket: the minimizer's hash. Equal windows share a bucket regardless of position.
        digest: a hash of all bytes of the piece.
        is_periodic: false if the windows within the piece are guaranteed to be distinct.
    """

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    bucket: np.ndarray
    digest: np.ndarray
    is_periodic: np.ndarray


def split_into_pieces(
    data: np.ndarray, offsets: np.ndarray, window_size: int, gram_size: int
) -> Iterator[Pieces]:
    """Group all windows of the texts ``data[offsets[i] : offsets[i + 1]]`` into pieces.

    The bytes are read in blocks, so the working memory does not depend on the length of a text.
    """
    grams_per_window = window_size - gram_size + 1
    powers, inverses = (
        np.cumprod(np.full(_BLOCK_BYTES + window_size, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    stops = offsets[1:] - window_size + 1
    boundaries = np.sort(np.concatenate([offsets[:-1], stops]))
    for block_start in range(0, len(data) - window_size + 1, _BLOCK_BYTES):
        block = data[block_start : block_start + _BLOCK_BYTES + window_size - 1]
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * powers[: len(block)], out=prefix_sums[1:])
        hashes = (prefix_sums[gram_size:] - prefix_sums[:-gram_size]) * inverses[
            : len(prefix_sums) - gram_size
        ]
        minimizers = _sliding_minimum(hashes * np.uint64(_HASH_BASE), grams_per_window)

        is_start = is_new(minimizers)
        in_block = slice(
            *np.searchsorted(boundaries, [block_start, block_start + len(minimizers)])
        )
        is_start[boundaries[in_block] - block_start] = True
        start, n_windows = _split_long_runs(
            np.flatnonzero(is_start), len(minimizers), grams_per_window
        )
        text_idx = np.searchsorted(offsets, start + block_start, "right") - 1
        in_bounds = start + block_start < stops[text_idx]
        text_idx = text_idx[in_bounds]
        start = start[in_bounds]
        n_windows = n_windows[in_bounds]

        digest, is_periodic = _inspect_pieces(
            block.tobytes(), start, n_windows, window_size
        )
        bucket = minimizers[start].view(np.int64)
        yield Pieces(
            text_idx,
            start + block_start - offsets[text_idx],
            n_windows,
            bucket,
            digest,
            is_periodic,
        )


class SuffixArray:
    """The suffixes of ``data``, sorted on at least ``min_depth`` bytes by bucket-pointer refinement.

    Based on Schürmann and Stoye (2007). Suffixes are initially bucketed by their first q bytes. A
    bucket with a common prefix of d bytes is sorted by the pointers of the suffixes d bytes later,
    and its sub-buckets are refined the same way, without rereading the text. Pointers are updated in
    place, so a bucket that refers to finished buckets gains their full depth in one step. The data
    is treated as circular, so no sentinel is needed.

    Attributes:
        order: the positions of the suffixes. A bucket is a range of slots in this array.
        pointers: for each position, the first slot of its bucket.
        depth: for each position, its bucket's common prefix length, capped at ``min_depth``. Below
            the cap, no suffix outside the bucket has that prefix.
    """

    def __init__(self, data: np.ndarray, min_depth: int, iterations: np.ndarray):
        """Sort in batches, refining each bucket in the latest of its suffixes' ``iterations``."""
        size = len(data)
        gram_size = min(_INITIAL_GRAM_LENGTH, min_depth)
        grams = np.ndarray(
            size, ">u8", np.resize(data, size + _INITIAL_GRAM_LENGTH), strides=(1,)
        )
        keys = grams.astype(np.uint64) >> np.uint64(
            8 * (_INITIAL_GRAM_LENGTH - gram_size)
        )
        self.order = np.arange(size)
        self.pointers = np.zeros(size, np.int64)
        self.depth = np.full(size, gram_size)

        slots = self._split(np.arange(size), keys)
        bucket_starts = run_starts(self.pointers[self.order[slots]])
        bucket_iterations = np.maximum.reduceat(
            iterations[self.order[slots]], bucket_starts
        )
        slot_iterations = np.repeat(
            bucket_iterations, np.diff(bucket_starts, append=len(slots))
        )
        for iteration in np.unique(bucket_iterations):
            self._finish(slots[slot_iterations == iteration], min_depth)

    def _finish(self, slots: np.ndarray, min_depth: int) -> None:
        """Refine whole buckets until each sub-bucket has one suffix or shares ``min_depth`` bytes."""
        while len(slots := slots[self.depth[self.order[slots]] < min_depth]):
            suffixes = self.order[slots]
            prefix_lengths = self.depth[suffixes]
            successors = (suffixes + prefix_lengths) % len(self.order)
            self.depth[suffixes] = np.minimum(
                prefix_lengths + self.depth[successors], min_depth
            )
            slots = self._split(
                slots, self.pointers[suffixes] << 32 | self.pointers[successors]
            )

    def _split(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort the slots into one bucket per key, and return those in non-singleton buckets."""
        sort_order = np.argsort(keys)
        suffixes = self.order[slots[sort_order]]
        is_start = is_new(keys[sort_order])
        self.order[slots] = suffixes
        self.pointers[suffixes] = np.maximum.accumulate(slots * is_start)
        return slots[~(is_start & np.roll(is_start, -1))]


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the sorted positions of the windows that occur more than once within the texts.

    Equal windows are adjacent in the suffix array. Texts are refined from end to start, so that
    most buckets depend only on pointers that are already final.
    """
    if len(data) <= window_size:
        return np.zeros(0, np.int64)
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    suffix_array = SuffixArray(
        data, window_size, remaining_bytes // _BYTES_PER_ITERATION
    )
    windows = suffix_array.order[
        ((remaining_bytes >= window_size) & (suffix_array.depth == window_size))[
            suffix_array.order
        ]
    ]
    left, right = windows[:-1], windows[1:]
    is_equal = suffix_array.pointers[left] == suffix_array.pointers[right]
    # Refinement can separate suffixes that differ only beyond the window, so compare their bytes.
    unmatched = np.flatnonzero(~is_equal)
    window_bytes = sliding_window_view(data, window_size)
    for pairs in np.array_split(
        unmatched, 1 + len(unmatched) * window_size // _COMPARED_BYTES
    ):
        is_equal[pairs] = (window_bytes[left[pairs]] == window_bytes[right[pairs]]).all(
            axis=1
        )
    is_repeated = np.zeros(len(data), bool)
    is_repeated[left[is_equal]] = is_repeated[right[is_equal]] = True
    return np.flatnonzero(is_repeated)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _split_long_runs(
    starts: np.ndarray, end: int, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split runs longer than ``max_length``, and return the starts and lengths of all runs."""
    n_parts = -(-np.diff(starts, append=end) // max_length)
    starts = np.repeat(starts, n_parts) + max_length * ranges(
        np.zeros_like(starts), n_parts
    )
    return starts, np.diff(starts, append=end)


def _inspect_pieces(
    block: bytes, starts: np.ndarray, n_windows: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's digest and whether it may contain duplicate windows.

    If two windows of a piece are equal, the overlap of all its windows recurs later in the piece.
    """
    digests, is_periodic = [], []
    for start, count in zip(starts.tolist(), n_windows.tolist()):
        piece = block[start : start + count + window_size - 1]
        digests.append(xxhash.xxh3_64_intdigest(piece))
        is_periodic.append(piece.find(piece[count - 1 : window_size], count) >= 0)
    return np.array(digests, np.uint64).view(np.int64), np.array(is_periodic, bool)
