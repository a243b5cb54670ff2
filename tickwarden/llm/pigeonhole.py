"""Hamming search by the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and assign them thresholds of -1 or more that sum to
``radius - m + 1``. Two fingerprints within the radius are then within the threshold on at least one
partition. Any such allocation finds every pair, so thresholds are chosen per fingerprint: skip (-1)
partitions where its bucket is large, and raise the threshold where its bucket is small.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.hamming import (
    FINGERPRINT_BITS,
    MAX_BUCKET_SIZE,
    bits_to_mask,
    find_verified_pairs,
)
from tickwarden.llm.lexing import combine_hashes, hash_to_index

POSTINGS_SCHEMA = (
    "bucket long, open_bits long, fingerprint long, is_entry boolean, is_probe boolean"
)

_SKETCH_BITS = 16
# Shuffling one more probe costs about as much as verifying this many candidates.
_PROBE_COST = 8.0


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, with a sketch of the fingerprint count per bucket."""

    bits: tuple[int, ...]
    sketch: np.ndarray

    def buckets(
        self, fingerprints: np.ndarray, flipped_bits: Sequence[int] = ()
    ) -> np.ndarray:
        """Return the bucket of each fingerprint after flipping the given bits."""
        mask = bits_to_mask(self.bits)
        return combine_hashes(
            (fingerprints ^ bits_to_mask(flipped_bits)) & mask, np.int64(mask), 0
        )

    def costs(self, fingerprints: np.ndarray, radius: int) -> np.ndarray:
        """Estimate the cost of each threshold from -1 to ``radius``, one row per fingerprint.

        Sizes come from the sketch for the fingerprint's own bucket and those one bit flip away.
        More distant buckets are assumed to have the mean size of those neighbours.
        """
        collision_rate = max(0.0, 1 / len(self.sketch) - 0.5 ** len(self.bits))
        sizes = np.maximum(self.sketch - self.sketch.sum() * collision_rate, 0)

        def estimate_size(*flipped_bits: int) -> np.ndarray:
            return sizes[
                hash_to_index(self.buckets(fingerprints, flipped_bits), _SKETCH_BITS)
            ]

        own_size = estimate_size()
        neighbour_size = sum(estimate_size(bit) for bit in self.bits) / len(self.bits)
        costs_by_distance = [
            comb(len(self.bits), distance)
            * (_PROBE_COST + (neighbour_size if distance else own_size))
            for distance in range(radius + 1)
        ]
        return np.cumsum([np.zeros(len(fingerprints)), *costs_by_distance], axis=0).T


def find_pigeonhole_pairs(
    distinct_df: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Find all pairs ``low < high`` of distinct ``fingerprint`` values within ``radius`` bits.

    The statistics cover all fingerprints and have a fixed size. They affect only the cost, not the result.
    """
    fingerprints = distinct_df.select("fingerprint")
    agreement = _bit_agreement(fingerprints)
    groups = group_correlated_bits(agreement, _partition_count(agreement[0, 0], radius))
    partitions = _build_sketches(fingerprints, groups)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            thresholds = allocate_thresholds(
                [part.costs(values, radius) for part in partitions], radius
            )
            for partition, threshold in zip(partitions, thresholds):
                yield from _generate_postings(partition, values, threshold)

    return find_verified_pairs(
        fingerprints.mapInArrow(emit_postings, POSTINGS_SCHEMA), radius, max_bucket_size
    )


def group_correlated_bits(
    agreement: np.ndarray, n_groups: int
) -> list[tuple[int, ...]]:
    """Split the bits into ``n_groups`` groups of nearly equal size, keeping correlated bits together.

    ``agreement`` holds the summed pairwise products of the bits encoded as -1 and 1. Concentrating
    the skew in a few partitions keeps the others selective, which unequal thresholds can exploit.
    """
    correlation = np.abs(agreement) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for remaining_groups in range(n_groups, 0, -1):
        group_size = len(unassigned) // remaining_groups
        group = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(group) < group_size:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(tuple(sorted(group)))
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray], radius: int) -> np.ndarray:
    """Return the cheapest valid thresholds, one row per partition and one column per fingerprint.

    ``costs[p][f, t + 1]`` is the cost of threshold t. A threshold consumes ``t + 1`` units of a
    ``radius + 1`` budget, so this is a knapsack problem, solved for all fingerprints at once.
    """
    budget = radius + 1
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[:, total::-1] + cost[:, : total + 1]
            for total in range(budget + 1)
        ]
        choices.append(np.stack([option.argmin(axis=1) for option in options], axis=1))
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)
    remaining = np.full(len(min_costs), budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(len(remaining)), remaining])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


def _partition_count(n_fingerprints: int, radius: int) -> int:
    """Return the cheapest partition count for uniform bits. More data means fewer, wider partitions."""

    def estimate_cost(n_partitions: int) -> float:
        width = FINGERPRINT_BITS // n_partitions
        allocations = [
            len(chunk) for chunk in np.array_split(range(radius + 1), n_partitions)
        ]
        n_probes = sum(
            comb(width, distance) for units in allocations for distance in range(units)
        )
        return n_probes * (_PROBE_COST + n_fingerprints / 2.0**width)

    return min(range(1, radius + 2), key=estimate_cost)


def _bit_agreement(fingerprints: DataFrame) -> np.ndarray:
    def sum_bit_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = (
                2.0
                * (
                    batch["fingerprint"].to_numpy()[:, None]
                    >> np.arange(FINGERPRINT_BITS)
                    & 1
                )
                - 1
            )
            sums = (signs.T @ signs).astype(np.int64).ravel()
            yield pa.record_batch({"cell": np.arange(len(sums)), "count": sums})

    return _table(
        fingerprints.mapInArrow(sum_bit_products, "cell long, count long"),
        (FINGERPRINT_BITS, FINGERPRINT_BITS),
    )


def _build_sketches(
    fingerprints: DataFrame, groups: Sequence[tuple[int, ...]]
) -> list[BitPartition]:
    def count_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_idx, bits in enumerate(groups):
                buckets = BitPartition(bits, np.zeros(0)).buckets(
                    batch["fingerprint"].to_numpy()
                )
                cell, count = np.unique(
                    hash_to_index(buckets, _SKETCH_BITS), return_counts=True
                )
                yield pa.record_batch(
                    {"cell": cell + (group_idx << _SKETCH_BITS), "count": count}
                )

    counts = fingerprints.mapInArrow(count_by_cell, "cell long, count long")
    return list(
        map(BitPartition, groups, _table(counts, (len(groups), 1 << _SKETCH_BITS)))
    )


def _table(counts: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum ``count`` by ``cell`` and collect the totals into a dense array of the given shape."""
    sums = counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    table = np.zeros(shape, np.int64)
    table.flat[sums["cell"].to_numpy()] = sums["count"].to_numpy()
    return table


def _generate_postings(
    partition: BitPartition, fingerprints: np.ndarray, thresholds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Index every fingerprint in its own bucket, and probe all buckets within its threshold."""
    for distance in range(max(thresholds.max(initial=0), 0) + 1):
        is_probe = thresholds >= distance
        selected = fingerprints[is_probe] if distance else fingerprints
        for flipped_bits in combinations(partition.bits, distance):
            yield pa.record_batch(
                {
                    "bucket": partition.buckets(selected, flipped_bits).view(np.int64),
                    "open_bits": np.full(len(selected), ~bits_to_mask(partition.bits)),
                    "fingerprint": selected,
                    "is_entry": np.full(len(selected), not distance),
                    "is_probe": np.ones(len(selected), bool) if distance else is_probe,
                }
            )
