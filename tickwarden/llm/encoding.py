"""Encode texts as token ids, serialized as little-endian unsigned 32-bit integers."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickwarden.llm.batches import flatten_text_bytes, iter_slices

ID_BYTES = 4

_MAX_CACHED_WORDS = 1_200_000
# Every lookup rehashes the cached words, so use large slices to amortize the cost.
_LOOKUP_BYTES = 8 << 20
_WORDS_PER_CALL = 256
_TEXTS_PER_BATCH = 256


def serialize_token_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian uint32 bytes."""
    return np.array(ids, "<u4").tobytes()


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text before every whitespace run and between a letter and a comma or period."""
    data, offsets = flatten_text_bytes(texts)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(boundaries, offsets), pa.int32()), words
    )


class Encoder:
    """Caching wrapper around a ``tokenizers`` tokenizer loaded from a JSON string.

    If the tokenizer drops whitespace and separates punctuation from letters, a text's ids are the
    concatenation of its words' ids. Each distinct word is then encoded once and cached, which
    produces the same ids much faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._find_separator()
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the serialized token ids of each non-null text, without adding special tokens."""
        if self._separator is None:
            for batch in iter_slices(texts):
                yield from self._encode_whole(batch.to_pylist())
            return
        for word_indices in map(
            self._numbered_words, iter_slices(texts, _LOOKUP_BYTES)
        ):
            for start in range(0, len(word_indices), _TEXTS_PER_BATCH):
                batch = word_indices.slice(start, _TEXTS_PER_BATCH)
                offsets = pc.subtract(batch.offsets, batch.offsets[0])
                ids = pa.ListArray.from_arrays(offsets, self._ids.take(batch.flatten()))
                yield from pc.binary_join(ids, b"").to_pylist()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [serialize_token_ids(encoding.ids) for encoding in encoded]

    def _find_separator(self) -> tuple[str, int] | None:
        """Return a special token and its id to delimit words, if they encode independently."""
        parts = ["One", "two", ",", "3", "'s", "four", ".", "com", "(five", "...)"]
        text_ids, *word_ids = self._encode_whole(
            ["One  two,\n\n3 's\tfour.com \r\n(five...) ", *parts]
        )
        added_tokens = sorted(self._tokenizer.get_added_tokens_decoder().items())
        special_tokens = [
            (token.content, token_id)
            for token_id, token in added_tokens
            if token.special
        ]
        return (
            special_tokens[0]
            if special_tokens and text_ids == b"".join(word_ids)
            else None
        )

    def _numbered_words(self, texts: pa.Array) -> pa.ListArray:
        """Cache any new words and return each text's words as indices into the cache."""
        if len(self._words) > _MAX_CACHED_WORDS:
            self._forget()
        word_lists = split_words(texts)
        words = word_lists.flatten().dictionary_encode()
        # Build the hash table on this batch's words and probe it with the cache to keep it small.
        batch_indices = (
            pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.dictionary), -1, np.int32)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(words.dictionary.take(cache_misses))
        return pa.ListArray.from_arrays(
            word_lists.offsets, cache_indices[words.indices.to_numpy()]
        )

    def _learn(self, words: pa.Array) -> None:
        batches = (
            words.slice(i, _WORDS_PER_CALL)
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        encoded = [
            pa.array(self._encode_words(batch.to_pylist()), pa.binary())
            for batch in batches
        ]
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        pa.default_memory_pool().release_unused()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words as one delimited string, or individually if any contains the separator."""
        separator, separator_id = self._separator
        (ids,) = self._encode_whole([separator.join(words)])
        offsets = (
            ID_BYTES * np.flatnonzero(np.frombuffer(ids, "<u4") == separator_id)
        ).tolist()
        if len(offsets) != len(words) - 1:
            return self._encode_whole(words)
        return [
            ids[offset + ID_BYTES : end]
            for offset, end in pairwise([-ID_BYTES, *offsets, len(ids)])
        ]
