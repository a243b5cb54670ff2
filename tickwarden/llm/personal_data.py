"""PII detection and redaction using validated regex matches, supplemented by a trained tagger.

The regexes produce the *base* spans: e-mail addresses, IP addresses, payment cards and
international phone numbers in standard formats. A conditional random field, trained on a small
table of labelled spans, adds what that data covers: other formats, or context-dependent PII types.
"""

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull

from tickwarden.llm.batches import annotate
from tickwarden.llm.crf import SpanTagger, fit_tagger
from tickwarden.llm.tables import unique_column_name
from tickwarden.llm.training import SampleLimit, collect_examples

BASE_KINDS = ("email", "ip", "card", "phone")
SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, is_base: boolean>>"
)
DEFAULT_SAMPLE_LIMIT = SampleLimit(max_rows=2_000, max_bytes=1 << 19)

Span = tuple[str, int, int, bool]

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile("[0-9]")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def fit_pii_tagger(
    labelled_df: DataFrame,
    sample_limit: SampleLimit = DEFAULT_SAMPLE_LIMIT,
    l2_penalty: float = 0.1,
) -> SpanTagger:
    """Train a tagger on ``text`` and ``spans`` (kind, start, end), sampled up to ``sample_limit``.

    A null ``spans`` array is treated as empty, and spans with a null field are ignored. A tagger
    trained without any spans predicts none.
    """
    valid_spans = F.filter(
        "spans", lambda span: isnotnull(span.kind) & isnotnull(span.start + span.end)
    )
    examples = collect_examples(
        labelled_df.select("text", valid_spans.alias("label")), sample_limit
    )
    return fit_tagger(
        examples.texts,
        [spans or [] for spans in examples.labels.to_pylist()],
        l2_penalty,
    )


def find_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add a ``spans`` column of detected PII, as code point offsets with exclusive ends.

    Spans are sorted by start, then in ``BASE_KINDS`` order. All base spans are included, even where
    different kinds overlap. A predicted span is added only if it overlaps no base span and, for IP
    addresses and cards, passes the same validation. Results depend only on the text, so duplicate
    rows get the same spans. Null and empty texts get none. An existing ``spans`` is replaced.
    """
    return annotate(
        docs, lambda texts: {"spans": _find_all_spans(texts, tagger)}, SPANS_SCHEMA
    )


def redact_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. Everything else is unchanged, including
    null texts.
    """
    redacted_col = unique_column_name(docs, "redacted")

    def redact_batch(texts: pa.Array) -> dict[str, list[str | None]]:
        pairs = zip(texts.to_pylist(), _find_all_spans(texts, tagger))
        return {
            redacted_col: [
                _redact_text(text, spans) if spans else None for text, spans in pairs
            ]
        }

    annotated_df = annotate(docs, redact_batch, f"{redacted_col} string")
    return annotated_df.withColumn("text", coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def find_base_spans(text: str) -> list[Span]:
    """Return each regex's leftmost non-overlapping matches that pass validation, in linear time."""
    spans = [("email", start, end, True) for start, end in _find_emails(text)]
    if _DIGIT.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                (kind, *match.span(), True)
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: span[1])


def _find_all_spans(texts: pa.Array, tagger: SpanTagger) -> list[list[Span]]:
    strings = texts.to_pylist()
    predicted: list[list[Span]] = [[] for _ in strings]
    validators = {"ip": _is_ip, "card": _is_card}
    for text_idx, start, end, kind_idx in zip(
        *(column.tolist() for column in tagger.tag(texts))
    ):
        kind = tagger.kinds[kind_idx]
        if kind not in validators or validators[kind](strings[text_idx][start:end]):
            predicted[text_idx].append((kind, start, end, False))
    return [
        _merge_spans(find_base_spans(text), spans)
        for text, spans in zip(strings, predicted)
    ]


def _merge_spans(base_spans: list[Span], predicted: list[Span]) -> list[Span]:
    starts = [span[1] for span in base_spans]
    max_ends = [0, *accumulate((span[2] for span in base_spans), max)]
    disjoint = [
        span for span in predicted if max_ends[bisect_left(starts, span[2])] <= span[1]
    ]
    return sorted(base_spans + disjoint, key=lambda span: span[1])


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield e-mail spans by scanning backwards from each domain, avoiding a quadratic search."""
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in re.findall("[0-9]+", text)]
    return len(octets) == 4 and all(
        len(octet) < 4 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(text: str) -> bool:
    """Return whether the text has 12 to 19 digits that pass the Luhn check."""
    digits = [int(digit) for digit in reversed(_DIGIT.findall(text))]
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_DIGIT.findall(text)) <= 15
