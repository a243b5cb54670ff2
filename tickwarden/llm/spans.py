"""Column expressions for span arrays: structs of ``kind``, ``start`` and ``end``, in code points."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    length,
    lit,
    sha2,
    size,
    substring,
    transform,
    zip_with,
)

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def format_spans(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )


def audit_columns(base_kinds: Sequence[str]) -> list[Column]:
    """Return columns that summarise ``spans`` without exposing the matched text.

    They hold the base span count per kind, a checksum of the base spans, and all formatted spans.
    """
    base_spans = F.filter("spans", lambda span: span.is_base)

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    return [
        *[count_spans(kind).alias(f"n_{kind}") for kind in base_kinds],
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    ]


def mask_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each span in the text with the placeholder. Spans must be sorted and disjoint.

    The gaps between spans are sliced from UTF-32, whose fixed width avoids scanning to each offset.
    """
    starts = concat(array(lit(0).cast("long")), spans["end"])
    ends = concat(spans["start"], array(length(text).cast("long")))

    def extract_gaps(utf32: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            gap_bytes = substring(
                utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), gap_bytes), "UTF-32")

        return zip_with(starts, ends, extract_gap)

    return array_join(bind_once(encode(text, "UTF-32"), extract_gaps), placeholder)
