"""Weighted SimHash document fingerprints and similarity search using permuted block tables.

Uses only built-in DataFrame functions. The tables follow Manku, Jain and Das Sarma (2007).
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tickwarden.llm.hamming import (
    FINGERPRINT_BITS,
    MAX_BUCKET_SIZE,
    hamming_distance,
    mask_array,
    split_mask,
    find_verified_pairs,
)
from tickwarden.llm.spans import bind_once
from tickwarden.llm.tables import text_or_empty
from tickwarden.operators.frames import join_aggregate
from tickwarden.storage.scratch import stage

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Pack each term's length (capped at this value) into its low hash bits, so terms can be grouped
# by sorting longs.
_LENGTH_BITS = 0b1111


def fingerprint_texts(
    docs: DataFrame, passthrough_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``passthrough_cols`` and a 64-bit SimHash ``fingerprint`` for each row.

    Terms are lowercased runs of letters and digits. Each distinct term has the weight
    ``length * (1 + floor(log2(count)))``, so short, frequent words do not dominate. The weight is
    added for each set bit of the term's hash and subtracted for each unset bit, and a fingerprint
    bit is set if its sum is positive. No corpus statistics are used, so fingerprints are
    comparable across runs.

    Null texts and texts without terms have fingerprint 0. Duplicate rows are preserved,
    passthrough values may be null, and other columns are ignored. Weights are partially
    aggregated before the shuffle.
    """
    exploded = docs.select(
        struct(*passthrough_cols).alias("carried"),
        xxhash64(text_or_empty()).alias("text_hash"),
        posexplode_outer(_term_counts(text_or_empty())).alias("position", "term"),
    )
    code = col("term.code")
    count = col("term.count")
    weighted_terms = exploded.select(
        "carried",
        "text_hash",
        (coalesce("position", lit(0)) == 0).alias("opens_row"),
        xxhash64(code).alias("bits"),
        zeroifnull(code.bitwiseAND(_LENGTH_BITS) * F.length(F.bin(count))).alias(
            "weight"
        ),
    )
    bit_sums = [
        f"sum((2 * (shiftright(bits, {bit}) & 1) - 1) * weight)"
        for bit in range(FINGERPRINT_BITS)
    ]
    set_bits = [
        expr(f"if({bit_sum} > 0, shiftleft(1L, {bit}), 0L)")
        for bit, bit_sum in enumerate(bit_sums)
    ]
    aggregated = weighted_terms.groupBy("carried", "text_hash").agg(
        reduce(lambda left, right: left.bitwiseOR(right), set_bits).alias(
            "fingerprint"
        ),
        count_if("opens_row").alias("n_rows"),
    )
    with_duplicates = aggregated.withColumn(
        "n_rows", explode(sequence(lit(1), "n_rows"))
    )
    return with_duplicates.select("carried.*", "fingerprint")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def find_similar_fingerprints(
    fingerprints: DataFrame,
    radius: int = 3,
    n_blocks: int | None = None,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Find all pairs ``low < high`` of non-null ``fingerprint`` values within ``radius`` bits.

    The bits are split into ``n_blocks`` blocks (default ``radius + 1``). A matching pair differs
    in at most ``radius`` blocks, so one table is built for each combination of the remaining
    blocks, keyed on them as if they had been permuted into a prefix. Using more blocks produces
    more tables, each of them sparser.
    """
    n_blocks = n_blocks or radius + 1
    if not radius < n_blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"blocks must exceed the radius and be at most {FINGERPRINT_BITS}."
        )
    key_masks = [
        sum(blocks)
        for blocks in combinations(split_mask(-1, n_blocks), n_blocks - radius)
    ]
    distinct = fingerprints.select("fingerprint").dropna().distinct()
    key_mask = col("front")
    postings = distinct.withColumn("front", explode(mask_array(key_masks))).select(
        xxhash64(key_mask, key_mask.bitwiseAND(col("fingerprint"))).alias("bucket"),
        bitwise_not(key_mask).alias("open_bits"),
        "fingerprint",
        lit(True).alias("is_entry"),
        lit(True).alias("is_probe"),
    )
    return find_verified_pairs(postings, radius, max_bucket_size)


def count_neighbours(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Count the other rows within ``radius`` bits of each distinct ``fingerprint`` as ``n_near``.

    Duplicate fingerprints are aggregated into a count, so they are never compared pairwise.
    """
    sizes = stage(
        fingerprints.select("fingerprint").dropna().groupBy("fingerprint").count()
    )
    both_directions = expr("stack(2, low, high, high, low) AS (owner, fingerprint)")
    edges = find_similar_fingerprints(sizes, radius).select(both_directions)
    neighbour_counts = join_aggregate(edges, sizes, ["fingerprint"]).select(
        "owner", "count"
    )
    duplicate_counts = sizes.select("fingerprint", col("count") - 1)
    counts = duplicate_counts.union(neighbour_counts).toDF("fingerprint", "count")
    return counts.groupBy("fingerprint").agg(F.sum("count").alias("n_near"))


def _term_counts(text: Column) -> Column:
    """Return an array of (``code``, ``count``) structs, one per distinct term."""

    def encode_term(term: Column) -> Column:
        length = least(F.length(term), lit(_LENGTH_BITS))
        return xxhash64(term).bitwiseAND(~_LENGTH_BITS).bitwiseOR(length)

    def run_length_encode(codes: Column) -> Column:
        size = F.size(codes)
        boundaries = F.filter(
            sequence(lit(0), size),
            lambda i: ~get(codes, i).eqNullSafe(get(codes, i - 1)),
        )

        def build_counts(boundaries: Column) -> Column:
            return transform(
                F.slice(boundaries, 2, size),
                lambda end, i: struct(
                    get(codes, end - 1).alias("code"),
                    (end - get(boundaries, i)).alias("count"),
                ),
            )

        return bind_once(boundaries, build_counts)

    terms = regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)
    return bind_once(sort_array(transform(terms, encode_term)), run_length_encode)
