"""Tests for weighted SimHash fingerprints and similarity search with block tables."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm import brute_force
from tests.llm.corpus import (
    collect_ordered_by_id,
    documents,
    edge_case_rows,
    generate_text,
)
from tickwarden.llm.fingerprints import (
    find_similar_fingerprints,
    count_neighbours,
    fingerprint_texts,
)
from tickwarden.llm.hamming import bits_to_mask


def weighted_simhash(text):
    votes = [0] * 64
    for term, count in Counter(re.findall(r"[^\W_]+", (text or "").lower())).items():
        length = min(len(term), 15)
        term_code = xxhash.xxh64_intdigest(term.encode(), 42) & ~15 | length
        term_hash = xxhash.xxh64_intdigest(term_code.to_bytes(8, "little"), 42)
        for bit in range(64):
            votes[bit] += (
                (1 if term_hash >> bit & 1 else -1) * length * count.bit_length()
            )
    return bits_to_mask(bit for bit in range(64) if votes[bit] > 0)


def test_edge_case_fingerprints_match_reference(odd_docs):
    expected = Counter(
        (doc_id, weighted_simhash(text)) for doc_id, text, _, _ in edge_case_rows()
    )
    assert Counter(map(tuple, fingerprint_texts(odd_docs).collect())) == expected


def test_small_edit_gives_small_hamming_distance(spark):
    rng = random.Random(1)
    text = generate_text(rng, 400)
    texts = [
        text,
        text.upper(),
        text + " One more.",
        generate_text(rng, 400, "su pe di go"),
    ]
    original, *others = collect_ordered_by_id(
        fingerprint_texts(documents(spark, texts)), "fingerprint"
    )
    uppercased, edited, unrelated = (
        ((original ^ other) % 2**64).bit_count() for other in others
    )
    assert uppercased == 0 and edited <= 3 and unrelated >= 20


@pytest.mark.parametrize(
    ("radius", "blocks", "max_bucket"), [(0, None, 256), (3, None, 64), (2, 5, 256)]
)
def test_finds_all_pairs_within_radius(spark, radius, blocks, max_bucket):
    rng = random.Random(2)
    values = [bits_to_mask(rng.sample(range(64), 32)) for _ in range(100)] * 2
    values += [
        value ^ bits_to_mask(rng.sample(range(64), rng.randint(1, 4)))
        for value in values
    ]
    values += [bits_to_mask(bits) for bits in combinations(range(0, 64, 3), 2)]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in [*values, None]], "fingerprint long"
    )
    pairs = find_similar_fingerprints(
        fingerprints_df, radius, blocks, max_bucket
    ).collect()
    assert sorted(pairs) == sorted(brute_force.find_close_pairs(values, radius))


def test_counts_duplicates_without_generating_pairs(spark):
    fingerprints_df = spark.range(500_002).selectExpr(
        "CASE id WHEN 0 THEN 7L WHEN 1 THEN 15 ELSE 0 END fingerprint"
    )
    assert dict(count_neighbours(fingerprints_df).collect()) == {
        0: 500_000,
        7: 500_001,
        15: 1,
    }
