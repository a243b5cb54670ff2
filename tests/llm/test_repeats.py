"""Tests for substring deduplication against brute-force window counting."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import find_repeated_ranges
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tickwarden.llm.jobs import repeated_passages
from tickwarden.llm.repeats import remove_duplicate_substrings
from tickwarden.llm.suffixes import (
    SuffixArray,
    split_into_pieces,
    find_repeated_windows,
)

SMALL_TEXTS = st.lists(
    st.text("ab\0", max_size=60).map(str.encode), min_size=1, max_size=5
)


def flat(texts):
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def sliding_windows(texts, length):
    return {
        (text_idx, offset): text[offset : offset + length]
        for text_idx, text in enumerate(texts)
        for offset in range(len(text) - length + 1)
    }


def assert_matches_brute_force(rows, length):
    texts = [(row.text or "").encode() for row in rows]
    for row, text, ranges in zip(
        rows, texts, find_repeated_ranges(texts, length), strict=True
    ):
        assert row.removed == ranges
        bounds = [0, *(bound for span in ranges for bound in span), len(text)]
        assert row.kept == b"".join(
            text[a:b] for a, b in zip(bounds[::2], bounds[1::2])
        )


@settings(deadline=None, database=None)
@given(SMALL_TEXTS, st.integers(1, 60), st.integers(1, 40))
def test_suffixes_are_sorted_regardless_of_bucket_scheduling(
    texts, length, batch_bytes
):
    data, _ = flat([b"a", *texts, *texts[:2]])
    suffix_array = SuffixArray(data, length, np.arange(len(data))[::-1] // batch_bytes)
    wrapped = np.resize(data, len(data) + length).tobytes()
    prefixes = [wrapped[offset : offset + length] for offset in range(len(data))]
    assert [prefixes[offset] for offset in suffix_array.order] == sorted(prefixes)


def test_finds_repeated_windows_when_finalized_pointers_distinguish_suffixes():
    passage = random.Random(1).randbytes(330)
    data, bounds = flat([passage + b"x" * 99, passage + b"y" * 99])
    assert find_repeated_windows(data, bounds, 300).tolist() == [
        *range(31),
        *range(429, 460),
    ]


@settings(deadline=None, database=None)
@given(SMALL_TEXTS, st.integers(1, 30))
def test_refinement_finds_repeated_windows(texts, length):
    texts = [*texts, texts[0][3:] * 2]
    data, bounds = flat(texts)
    windows = sliding_windows(texts, length)
    substrings = list(windows.values())
    expected = [
        bounds[text_idx] + offset
        for (text_idx, offset), window in windows.items()
        if substrings.count(window) > 1
    ]
    assert find_repeated_windows(data, bounds, length).tolist() == expected


@settings(deadline=None, database=None)
@given(SMALL_TEXTS, st.integers(1, 8), st.integers(0, 8))
def test_pieces_cover_each_window_once_and_duplicates_share_a_bucket(
    texts, ngram_size, extra
):
    windows = sliding_windows(texts, ngram_size + extra)
    covered, buckets = [], {}
    for pieces in split_into_pieces(*flat(texts), ngram_size + extra, ngram_size):
        for text_idx, start, count, bucket, _, is_periodic in zip(*pieces):
            positions = [(text_idx, offset) for offset in range(start, start + count)]
            covered += positions
            assert all(
                buckets.setdefault(windows[pos], bucket) == bucket for pos in positions
            )
            assert is_periodic or len({windows[pos] for pos in positions}) == count
    assert covered == list(windows)


@pytest.mark.parametrize(("length", "max_bucket"), [(400, 2048), (400, 3), (25, 2048)])
def test_deduplication_matches_brute_force(spark, length, max_bucket):
    rng = random.Random(1)
    passage = generate_text(rng, 150)
    line = generate_text(rng, 50)
    boundary_text = generate_text(rng, 200)
    texts = [
        generate_text(rng, 90) + shared + generate_text(rng, 90)
        for shared in [passage, line] * 20
    ]
    texts += ["<" + boundary_text[:length] + ">", "[" + boundary_text[:length] + "]"]
    texts += [
        "<" + boundary_text[-length + 1 :] + ">",
        "[" + boundary_text[-length + 1 :] + "]",
    ]
    texts += [
        "é" * (length // 2 + 1),
        "xyz" * (length // 3 + 2),
        "q" * length,
        generate_text(rng, 80) * 2,
    ]
    texts += ["é" + passage[:length] + "ü", "©" + passage[:length] + "ö"]
    texts += [passage[: length // 2], passage[length // 2 : length + 1]]
    assert_matches_brute_force(
        remove_duplicate_substrings(
            documents(spark, texts), length, max_bucket
        ).collect(),
        length,
    )


def test_report_measures_passages_in_bytes_not_words(spark, tmp_path):
    # Synthetic passages: two of 80 words (399 and 400 bytes) and a single 400-byte word.
    short, long = (" ".join(f"{letter}{i:03}" for i in range(80)) for letter in "ab")
    passages = [(short, 0), (long + ".", 400), ("é" * 200, 400)]
    texts, expected = [], []
    for passage, n_removed in passages:
        for left, right in ["<>", "[]"]:
            text = left + passage + right
            digest = sha256((left + right if n_removed else text).encode()).hexdigest()
            expected.append(
                (len(texts), len(text.encode()), n_removed, int(n_removed > 0), digest)
            )
            texts.append(text)
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = repeated_passages(spark, str(tmp_path))
    assert report.columns[:5] == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert sorted(row[:5] for row in report.collect()) == expected


def test_handles_edge_case_rows(odd_docs):
    rows = (
        remove_duplicate_substrings(odd_docs, 100)
        .filter("key = 'mine' AND found = 'mine'")
        .collect()
    )
    assert len(rows) == len(edge_case_rows())
    assert_matches_brute_force(rows, 100)


def test_handles_empty_input(no_docs):
    assert remove_duplicate_substrings(no_docs).collect() == []
