"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
import xxhash


def simhash(text: str | None) -> int:
    """Compute the unsigned 64-bit SimHash of the text's three-word shingles."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def find_close_pairs(fingerprints: Iterable[int], radius: int) -> set[tuple[int, int]]:
    """Return all (low, high) pairs of distinct fingerprints within the Hamming radius."""
    values = sorted(set(fingerprints))
    return {
        (low, high)
        for i, low in enumerate(values)
        for high in values[i + 1 :]
        if ((low ^ high) % 2**64).bit_count() <= radius
    }


def find_component_roots(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_repeated_ranges(
    texts: Sequence[bytes], length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte ranges covered by n-grams that repeat in the corpus."""

    def extract_ngrams(text: bytes) -> list[bytes]:
        return [text[i : i + length] for i in range(len(text) - length + 1)]

    counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    ranges = []
    for text in texts:
        covered = bytearray(len(text))
        for i, ngram in enumerate(extract_ngrams(text)):
            if counts[ngram] > 1:
                covered[i : i + length] = b"x" * length
        ranges.append([match.span() for match in re.finditer(b"x+", covered)])
    return ranges


def find_pii_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each PII regex match that passes validation."""

    def get_digits(match: str) -> list[int]:
        return [int(character) for character in match if character in "0123456789"]

    def passes_luhn(match: str) -> bool:
        weighted = [
            digit * (1 + i % 2) for i, digit in enumerate(get_digits(match)[::-1])
        ]
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(get_digits(match)) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(get_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for base pattern matches whose capture meets the minimum length."""
    rules = {
        "assign": (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
            12,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 18),
        "hex": ("([0-9a-f]+)", 16),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in rules.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def top_k_by_inner_product(
    ids: np.ndarray, vectors: np.ndarray, query_idx: int, k: int
) -> list[int]:
    """Return the top-k IDs by inner product with row ``query_idx``, excluding that row."""
    scores = (vectors.astype(float) * vectors[query_idx].astype(float)).sum(axis=1)
    return [int(ids[i]) for i in np.lexsort((ids, -scores))[: k + 1] if i != query_idx][
        :k
    ]
