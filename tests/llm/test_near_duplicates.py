"""Tests for SimHash near-duplicate grouping, pigeonhole search and connected components."""

import random
from itertools import combinations, product

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import documents, id_counts, edge_case_rows, generate_text
from tickwarden.llm.components import connected_components
from tickwarden.llm.hamming import bits_to_mask
from tickwarden.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    shingle_simhash,
)
from tickwarden.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    find_pigeonhole_pairs,
)


@pytest.mark.parametrize(
    "text",
    ["", " \t", "One", "a B", "a b c d", "É é\xa0x\x0by\x1cz  w", "a b " * 40_000],
)
def test_simhash_matches_brute_force(text):
    assert shingle_simhash(text.encode()) % 2**64 == brute_force.simhash(text)


@pytest.mark.parametrize(("n_partitions", "radius"), [(1, 2), (2, 2), (3, 2), (3, 5)])
def test_allocates_minimum_cost_valid_thresholds(n_partitions, radius):
    costs = (
        np.random.default_rng(0).random((n_partitions, 30, radius + 2)).cumsum(axis=2)
    )
    allocations = product(range(-1, radius + 1), repeat=n_partitions)
    valid = [alloc for alloc in allocations if sum(alloc) == radius - n_partitions + 1]
    for row, actual in enumerate(allocate_thresholds(costs, radius).T):
        totals = {
            alloc: sum(costs[p, row, t + 1] for p, t in enumerate(alloc))
            for alloc in valid
        }
        assert tuple(actual) == min(totals, key=totals.get)


def test_correlated_bits_share_a_partition():
    signs = np.random.default_rng(0).choice([-1, 1], (2_000, 64))
    signs[:, ::4] = signs[:, :1]
    groups = group_correlated_bits(signs.T @ signs, 4)
    assert groups[0] == tuple(range(0, 64, 4))
    assert sorted(bit for group in groups for bit in group) == list(range(64))


@pytest.mark.parametrize(("radius", "max_bucket"), [(0, 256), (2, 16), (3, 256)])
def test_finds_all_pairs_with_dense_cluster(spark, radius, max_bucket):
    rng = random.Random(1)
    values = {bits_to_mask(rng.sample(range(64), 32)) for _ in range(100)}
    values |= {
        value ^ bits_to_mask(rng.sample(range(64), rng.randint(1, 4)))
        for value in values
    }
    values |= {
        bits_to_mask(bits)
        for count in range(4)
        for bits in combinations(range(3, 64, 5), count)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    pairs = find_pigeonhole_pairs(fingerprints_df, radius, max_bucket).collect()
    assert sorted(pairs) == sorted(brute_force.find_close_pairs(values, radius))


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(-500, 500), 400)
    pairs = [
        *zip(nodes[:100], nodes[1:101]),
        *((nodes[200], leaf) for leaf in nodes[201:]),
    ]
    edges = [(min(pair), max(pair)) for pair in pairs]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "low long, high long")
        ).collect()
    )
    assert {
        node: roots.get(node, node) for node in nodes
    } == brute_force.find_component_roots(nodes, edges)


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    originals = [generate_text(rng, 500) for _ in range(8)]
    texts = [
        f"{rng.choice(originals)} {generate_text(rng, rng.randrange(12))}"
        for _ in range(60)
    ]
    fingerprints = list(map(brute_force.simhash, texts))
    pairs = combinations(range(60), 2)
    roots = brute_force.find_component_roots(
        range(60),
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() < 3
        ],
    )
    assert 8 <= len(set(roots.values())) < len(set(fingerprints))
    actual = sorted(near_duplicate_groups(documents(spark, texts)).collect())
    assert [(row.fingerprint % 2**64, row.component_id) for row in actual] == [
        *zip(fingerprints, roots.values())
    ]


def test_handles_edge_case_rows(odd_docs):
    groups = near_duplicate_groups(odd_docs).collect()
    assert id_counts(groups) == id_counts(edge_case_rows())
    blank_doc_components = {
        row.doc_id: row.component_id for row in groups if not row.fingerprint
    }
    assert blank_doc_components == dict.fromkeys([None, 3, 4, 5], 3)
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert id_counts(deduplicated_df.filter("key = 'mine'").collect()) == {
        1: 2,
        None: 1,
        3: 1,
        -6: 1,
        2**62: 1,
        8: 1,
    }


def test_handles_empty_input(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
