"""Secret scanning with proximity matching, using only built-in DataFrame functions.

A credential has up to three roles: an identifier, a secret and an endpoint. Base patterns are
specific enough to be reported alone. Weak patterns, such as a username, a short password or a URL,
are common in benign text, so they are reported only if there is a complementary match nearby in
the same scope (paragraph). A secret complements an identifier or an endpoint, and vice versa.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    explode,
    expr,
    inline,
    isnull,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tickwarden.llm.spans import bind_once, mask_spans
from tickwarden.llm.tables import (
    join_findings,
    row_key,
    unique_column_name,
    text_or_empty,
)
from tickwarden.storage.scratch import stage

SPAN_SCHEMA = "start: long, rule: int, end: long, kind: string, is_base: boolean, is_linked: boolean"


class DetectionRule(NamedTuple):
    """A regex rule. Its leftmost, non-overlapping matches are kept if they also match ``check``."""

    kind: str
    role: str
    is_base: bool
    pattern: str
    check: str = ""


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT = f"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}[A-Za-z0-9+/_.=-]"
_OPAQUE_TOKEN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+=*"
_WEAK_SECRET_NAME = (
    r"(?i)(?:pass(?:word|wd|phrase)|pwd|secret(?:_access)?(?:_key)?|token|api_?key)"
)
_ACCOUNT_NAME = r"(?i)(?:user(?:_?name|_?id)?|login|client_?id|account_?id|key_?id)"
_HOST_NAME = "(?i)(?:host(?:name)?|server)"
_URL = r"(?<![a-z])[a-z][a-z0-9+]{1,15}+://[^\s\"'<>]*[A-Za-z0-9/]"

# Rule order breaks ties between spans with the same start offset.
RULES = (
    DetectionRule(
        "assign", "secret", True, f"{_ASSIGNMENT}+", check=f"^{_ASSIGNMENT}{{12}}"
    ),
    DetectionRule("access", "identifier", True, "AKIA[A-Z0-9]{14,}"),
    DetectionRule("hex", "secret", True, "[0-9a-f]{16,}"),
    DetectionRule(
        "password",
        "secret",
        False,
        rf"{_WEAK_SECRET_NAME}{_ASSIGNMENT_OPERATOR}[^\s\"',;]{{4,}}",
    ),
    DetectionRule(
        "opaque",
        "secret",
        False,
        _OPAQUE_TOKEN,
        check="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    DetectionRule(
        "account",
        "identifier",
        False,
        f"{_ACCOUNT_NAME}{_ASSIGNMENT_OPERATOR}[A-Za-z0-9_.@-]{{3,}}",
    ),
    DetectionRule("url", "endpoint", False, _URL),
    DetectionRule(
        "host",
        "endpoint",
        False,
        f"{_HOST_NAME}{_ASSIGNMENT_OPERATOR}[A-Za-z0-9_.:-]{{3,}}",
    ),
)
_SCOPE_END = DetectionRule("scope_end", "none", False, r"\n[\x20\t\r]*+\n")


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Add a ``spans`` column of detected credentials, sorted by start offset and then by rule.

    Offsets are in code points, with an exclusive end. ``is_linked`` is true if a non-overlapping
    complementary match is at most ``reach`` code points away in the same paragraph. Weak matches
    contained in a base span are dropped. Null and empty texts have no spans. Rows are processed
    independently, even with null or duplicate ids. An existing ``spans`` column is replaced.
    """
    span = struct("start", "rule", "end", "kind", "is_base", "is_linked")
    spans = sort_array(collect_list(span))
    empty = array().cast(f"array<struct<{SPAN_SCHEMA}>>")
    findings = (
        _find_reportable_matches(docs, reach).groupBy("key").agg(spans.alias("spans"))
    )
    return join_findings(docs, findings).withColumn("spans", coalesce("spans", empty))


def redact_secrets(
    docs: DataFrame, reach: int = 200, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace the spans that ``find_secrets`` detects in ``text`` with ``placeholder``.

    Overlapping or adjacent spans are merged first. Texts without findings, including nulls, and
    all other columns are unchanged.
    """
    window = Window.partitionBy("key").orderBy("start", "rule")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    matches = _find_reportable_matches(docs, reach).withColumn(
        "is_apart", col("start") > prev_max_end
    )
    matches = matches.withColumn("stretch", count_if("is_apart").over(window))
    merged_span = struct(F.min("start").alias("start"), F.max("end").alias("end"))
    merged = matches.groupBy("key", "stretch").agg(merged_span.alias("bounds"))

    spans_col = unique_column_name(docs, "stretches")
    findings = merged.groupBy("key").agg(
        sort_array(collect_list("bounds")).alias(spans_col)
    )
    redacted = mask_spans(make_valid_utf8("text"), col(spans_col), placeholder)
    text = when(isnull(spans_col), col("text")).otherwise(redacted)
    return join_findings(docs, findings).withColumn("text", text).drop(spans_col)


def _find_reportable_matches(docs: DataFrame, reach: int) -> DataFrame:
    if reach < 0:
        raise ValueError("reach must not be negative.")
    matches = stage(_extract_matches(docs))
    linked = _find_linked_matches(matches, reach).withColumn("is_linked", lit(True))
    flagged = matches.join(linked, ["key", "rule", "start"], "left").fillna(
        {"is_linked": False}
    )
    return flagged.filter("is_base OR is_linked")


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Return one row per rule match per distinct input row. Shuffles lengths, never text."""
    rules = [*RULES, _SCOPE_END]

    def match_all_rules(text: Column) -> Column:
        """Match base and secret rules first, and the remaining rules only if any of those match."""
        primary, secondary = [], []
        for rule_idx, rule in enumerate(rules):
            is_primary = rule.is_base or rule.role == "secret"
            (primary if is_primary else secondary).append(
                _match_rule(text, rule_idx, rule)
            )
        return bind_once(
            concat(*primary), lambda arr: when(size(arr) > 0, concat(arr, *secondary))
        )

    match_array = bind_once(make_valid_utf8(text_or_empty()), match_all_rules)
    raw_matches = docs.select(row_key().alias("key"), inline(match_array)).distinct()
    end = F.sum("advance").over(Window.partitionBy("key", "rule").orderBy("number"))
    with_offsets = raw_matches.repartition("key").withColumn("end", end)
    with_offsets = with_offsets.withColumn("start", col("end") - col("length")).filter(
        "passes"
    )

    def get_rule_field(name: str) -> Column:
        return lit([getattr(rule, name) for rule in rules])[col("rule")]

    is_scope_end = col("rule") == len(RULES)
    window = Window.partitionBy("key").orderBy("start", "rule")
    base_end = F.max(when(get_rule_field("is_base"), col("end")).otherwise(0)).over(
        window
    )
    matches = with_offsets.select(
        "key",
        "rule",
        "start",
        "end",
        *[get_rule_field(name).alias(name) for name in ("kind", "role", "is_base")],
        count_if(is_scope_end).over(window).alias("scope"),
        (col("end") > base_end).alias("adds_text"),
    )
    return matches.filter(~is_scope_end & (col("is_base") | col("adds_text"))).drop(
        "adds_text"
    )


def _match_rule(text: Column, rule_idx: int, rule: DetectionRule) -> Column:
    """Return each match's length and its end offset relative to the end of the previous match.

    Matches that fail the check are needed to compute offsets, so they are kept if any match passes.
    """

    def build_match_structs(matches: Column, gaps: Column) -> Column:
        return transform(
            matches,
            lambda match, idx: struct(
                lit(rule_idx).alias("rule"),
                idx.alias("number"),
                length(match).alias("length"),
                (length(gaps[idx]) + length(match)).alias("advance"),
                match.rlike(rule.check).alias("passes"),
            ),
        )

    def build_if_any_valid(matches: Column) -> Column:
        structs = bind_once(
            split(text, rule.pattern), lambda gaps: build_match_structs(matches, gaps)
        )
        any_valid = exists(matches, lambda match: match.rlike(rule.check))
        return when(any_valid, structs).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(rule.pattern), 0), build_if_any_valid)


def _find_linked_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Find matches with a complementary match within ``reach``, using a binned range join.

    A match that starts within ``reach`` of another's end is in the same bin as that end or the next.
    Matches of a rule do not overlap, so the rows per bin are bounded regardless of text length.
    """

    def build_join_side(name: str, bin_id: Column) -> DataFrame:
        match = struct(
            "rule", "start", "end", (col("role") == "secret").alias("is_secret")
        )
        return matches.select("key", "scope", bin_id.alias("cell"), match.alias(name))

    end_bin = expr(f"end div {reach + 1}")
    earlier = build_join_side("earlier", explode(array(end_bin, end_bin + 1)))
    later = build_join_side("later", expr(f"start div {reach + 1}"))
    pairs = earlier.join(later, ["key", "scope", "cell"]).filter(
        (col("later.start") - col("earlier.end")).between(0, reach)
        & (col("earlier.is_secret") != col("later.is_secret"))
    )
    linked = pairs.select("key", explode(array("earlier", "later")).alias("part"))
    return linked.select("key", "part.rule", "part.start").distinct()
