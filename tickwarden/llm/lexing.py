"""Vectorized tokenization into words, numbers and punctuation, as arrays of hashes and shapes."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE, LOWER, UPPER, DIGIT, MARK = range(5)

# Smaller shapes are words and numbers. A punctuation shape is this offset plus its one-byte code.
FIRST_PUNCTUATION_SHAPE = 256
_FIRST_NUMBER_SHAPE = 32
_MAX_NUMBER_LENGTH = 20
_MAX_WORD_LENGTH = 4

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _character_entry(character: str) -> int:
    """Pack the character class into the high byte and a case-insensitive code into the low byte."""
    category = unicodedata.category(character)
    if character.isspace() and character != "\n":
        char_class = SPACE
    elif category == "Nd":
        char_class = DIGIT
    elif category[0] in "LM" and unicodedata.east_asian_width(character) != "W":
        char_class = UPPER if character.isupper() else LOWER
    else:
        char_class = MARK
    lower_code = ord(character.lower()[0])
    return char_class << 8 | (
        lower_code if lower_code < 128 else 128 + lower_code % 127
    )


_CHARACTER_TABLE = np.array(
    [_character_entry(chr(code_point)) for code_point in range(0x20000)], np.uint16
)


class Tokens(NamedTuple):
    """Parallel arrays with one entry per token, in text order.

    A token is a run of letters, a run of digits, or any other single non-whitespace character.
    Each newline and ideograph is a separate token.

    Attributes:
        text: index of the token's text within the slice.
        start, end: code point offsets within that text (end is exclusive).
        word: case-insensitive hash of the token's length and its first and last eight characters.
        head: the first eight characters, packed as case-insensitive one-byte codes.
        shape: encodes a word's capitalization and length, a number's length, or the punctuation
            character.
        spaced: whether the token is followed by a space or the end of the text.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word: np.ndarray
    head: np.ndarray
    shape: np.ndarray
    spaced: np.ndarray

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of tokens with at least ``length`` characters.

        ``length`` is the prefix length and must be at most 8.
        """
        indices = np.flatnonzero(self.end - self.start >= length)
        return indices, combine_hashes(
            self.head[indices] & _LOW_BYTE_MASKS[length], length
        )


def punctuation_shapes(characters: str) -> list[int]:
    """Return the shape codes of the given ASCII punctuation characters."""
    return [FIRST_PUNCTUATION_SHAPE + ord(character) for character in characters]


def combine_hashes(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine the inputs element-wise into 64-bit hashes."""
    state = first.astype(np.uint64) * _HASH_MULTIPLIER
    for other in others:
        state ^= state >> np.uint64(29)
        state += np.asarray(other).astype(np.uint64, copy=False)
        state *= _HASH_MULTIPLIER
    return state


def hash_to_index(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to an index into a table of ``2 ** bits`` weights."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize an array of non-null texts."""
    strings = texts.to_pylist()
    text_offsets = np.cumsum([1, *(len(string) + 1 for string in strings)])
    padded = " ".join(["", *strings, " " * 8])
    entries = _CHARACTER_TABLE.take(
        np.frombuffer(padded.encode("utf-32-le"), np.uint32), mode="clip"
    )
    char_classes = (entries >> 8).astype(np.uint8)
    codes = entries.astype(np.uint8)

    uncased_classes = char_classes - (char_classes == UPPER)
    is_boundary = (uncased_classes[1:] != uncased_classes[:-1]) | (
        uncased_classes[1:] == MARK
    )
    start = np.flatnonzero(is_boundary & (uncased_classes[1:] != SPACE)) + 1
    end = np.flatnonzero(is_boundary & (uncased_classes[:-1] != SPACE)) + 1
    length = end - start

    byte_windows = np.ndarray(len(codes) - 7, "<u8", codes, strides=(1,))
    head = byte_windows[start] & _LOW_BYTE_MASKS.take(length, mode="clip")
    tail = byte_windows[np.maximum(end - 8, 0)] * (length > 8)

    first_class = char_classes[start]
    capitalization = (first_class == UPPER).astype(np.int64) + (
        char_classes[end - 1] == UPPER
    )
    shape = np.select(
        [first_class == MARK, first_class == DIGIT],
        [
            FIRST_PUNCTUATION_SHAPE + codes[start].astype(np.int64),
            _FIRST_NUMBER_SHAPE + np.minimum(length, _MAX_NUMBER_LENGTH),
        ],
        capitalization * 8 + np.minimum(length, _MAX_WORD_LENGTH),
    )

    text_index = np.repeat(
        np.arange(len(strings)), np.diff(np.searchsorted(start, text_offsets))
    )
    text_start = text_offsets[text_index]
    return Tokens(
        text=text_index,
        start=start - text_start,
        end=end - text_start,
        word=combine_hashes(head, tail, length),
        head=head,
        shape=shape,
        spaced=char_classes[end] == SPACE,
    )
