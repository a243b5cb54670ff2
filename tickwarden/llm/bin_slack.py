"""Minimum bin slack packing (Gupta and Ho, 1999): minimise unused space one window at a time."""

from bisect import bisect_right, insort
from collections import deque
from collections.abc import Iterable
from typing import Generic, TypeVar

Item = TypeVar("Item")


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> dict[int, int]:
    """Return item counts by length whose total is closest to ``capacity`` without exceeding it.

    ``length_counts`` holds (length, count) pairs. Bit s of a bitset is set if sum s is reachable.
    Counts are split into chunks of 1, 2, 4 and so on, and the search stops at the first exact fit,
    so passing the longest items first saves the short ones for the windows that need them.
    """
    mask = (2 << capacity) - 1
    reachable, history = 1, []
    for length, count in length_counts:
        remaining = min(count, capacity // length)
        chunk_size = 1
        while remaining and not reachable >> capacity:
            chunk_size = min(chunk_size, remaining)
            history.append((reachable, length, chunk_size))
            reachable = (reachable | reachable << length * chunk_size) & mask
            remaining = remaining - chunk_size
            chunk_size = 2 * chunk_size
        if reachable >> capacity:
            break
    total, selected = reachable.bit_length() - 1, {}
    for prev_reachable, length, chunk_size in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] = selected.get(length, 0) + chunk_size
            total -= length * chunk_size
    return selected


class PackingPool(Generic[Item]):
    """A buffer of items to pack, indexed by length. Equal lengths are removed in FIFO order."""

    def __init__(self) -> None:
        self.total = 0
        self._lengths: list[int] = []
        self._items: dict[int, deque[Item]] = {}

    def add(self, length: int, item: Item) -> None:
        """Add an item. ``length`` must be positive."""
        if length not in self._items:
            insort(self._lengths, length)
        self._items.setdefault(length, deque()).append(item)
        self.total += length

    def take_longest(self) -> Item:
        """Remove and return the longest item."""
        return self._take(self._lengths[-1])

    def take_window(self, capacity: int) -> list[Item]:
        """Remove and return the longest item and those that best fill the remaining capacity."""
        remaining = capacity - self._lengths[-1]
        window = [self.take_longest()]
        candidate_lengths = reversed(
            self._lengths[: bisect_right(self._lengths, remaining)]
        )
        length_counts = (
            (length, len(self._items[length])) for length in candidate_lengths
        )
        for length, count in solve_subset_sum(length_counts, remaining).items():
            window += [self._take(length) for _ in range(count)]
        return window

    def _take(self, length: int) -> Item:
        item = self._items[length].popleft()
        if not self._items[length]:
            del (
                self._items[length],
                self._lengths[bisect_right(self._lengths, length) - 1],
            )
        self.total -= length
        return item
