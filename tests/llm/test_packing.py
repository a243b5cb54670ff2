"""Tests that sequence packing preserves all tokens and keeps padding low."""

import os
import random
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, edge_case_rows, generate_text
from tickwarden.llm.bin_slack import solve_subset_sum
from tickwarden.llm.encoding import Encoder, serialize_token_ids
from tickwarden.llm.packing import (
    Piece,
    assemble_sequences,
    fill_windows,
    pack_documents,
)

EOS_ID = 2


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name="word_bpe_49k.json"):
    encoded = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    return [serialize_token_ids(encoding.ids) for encoding in encoded]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=4),
    st.integers(0, 90),
)
def test_subset_sum_minimizes_slack(length_counts, capacity):
    choices = product(
        *(
            range(0, length * count + 1, length)
            for length, count in length_counts.items()
        )
    )
    selected = solve_subset_sum(length_counts.items(), capacity)
    assert all(count <= length_counts[length] for length, count in selected.items())
    assert sum(length * count for length, count in selected.items()) == max(
        total for total in map(sum, choices) if total <= capacity
    )


@pytest.mark.parametrize(
    ("lengths", "max_slack", "windows"),
    [
        ([5, 4, 3, 3, 3, 2], 0, [[5, 2, 3], [4, 3, 3]]),
        ([23, 7], 0, [[10], [10], [7, 3]]),
        ([6, 6, 6], 10, [[6], [6], [6]]),
        ([6, 6, 6], 0, [[6, 4], [6, 2]]),
    ],
)
def test_splits_documents_only_when_needed(lengths, max_slack, windows):
    pieces = [
        Piece(0, length, 0, serialize_token_ids(range(length))) for length in lengths
    ]
    packed = fill_windows(pieces, 10, max_slack)
    assert [[piece.length for piece in window] for window in packed] == windows


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name):
    rng = random.Random(1)
    fragments = [
        *"aΣİ \n\t\x0b\x1c\x85\xa0\u0301.,!'😀7",
        "'s",
        "word",
        "<|startoftext|>",
        "<|endoftext|>",
    ]
    encoder = Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    for alphabet in (fragments[:-2], fragments):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(600)
        ]
        assert list(encoder.encode(pa.array(texts))) == reference_token_ids(texts, name)


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, int(rng.lognormvariate(3.5, 1))) for _ in range(600)]
    pieces = pack_documents(
        documents(spark, texts), tokenizer_path(), EOS_ID, 256, 2, 80_000
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces, 0, 256).collect()
    }
    unpacked = defaultdict(bytes)
    token_counts = Counter()
    for piece in sorted(pieces.collect()):
        assert 4 * piece.start == len(unpacked[piece.doc_id])
        unpacked[piece.doc_id] += sequences[piece.sequence_id].ids[4 * piece.offset :][
            : 4 * piece.length
        ]
        token_counts[piece.sequence_id] += piece.length
    assert list(unpacked.values()) == [
        ids + serialize_token_ids([EOS_ID]) for ids in reference_token_ids(texts)
    ]
    assert (
        max(token_counts.values()) == 256
        and sum(total < 254 for total in token_counts.values()) <= 3
    )


def test_power_of_two_length_is_not_padded(spark):
    rows = [
        (0, 0, 2, serialize_token_ids([7, 8])),
        (1, 2, 1, serialize_token_ids([9])),
        (1, 0, 2, serialize_token_ids([7, 8])),
    ]
    pieces = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    assert sorted(assemble_sequences(pieces, pad_id=1, capacity=8).collect()) == [
        (0, 2, serialize_token_ids([7, 8])),
        (1, 3, serialize_token_ids([7, 8, 9, 1, 1, 1, 1, 1])),
    ]


def test_handles_edge_case_rows(odd_docs):
    pieces = pack_documents(odd_docs, tokenizer_path(), EOS_ID).collect()
    token_counts = [
        len(ids) // 4 + 1
        for ids in reference_token_ids([row[1] or "" for row in edge_case_rows()])
    ]
    first_pieces = Counter(
        (piece.doc_id, piece.doc_tokens) for piece in pieces if piece.start == 0
    )
    assert first_pieces == Counter(
        zip((row[0] for row in edge_case_rows()), token_counts)
    )
    assert sum(piece.length for piece in pieces) == sum(token_counts)
