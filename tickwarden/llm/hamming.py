"""Candidate verification for Hamming search, with lossless splitting of oversized buckets.

Uses only built-in DataFrame functions.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    col,
    count_if,
    explode,
    lit,
    lower,
    lpad,
    map_from_arrays,
    xxhash64,
)

from tickwarden.operators.frames import join_aggregate, union_all
from tickwarden.storage.scratch import stage

FINGERPRINT_BITS = 64
MAX_BUCKET_SIZE = 256


def bits_to_mask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    mask = sum(1 << int(bit) for bit in bits)
    return mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)


def split_mask(mask: int, n_parts: int) -> list[int]:
    """Split ``mask`` into ``n_parts`` disjoint masks with nearly equal bit counts."""
    bits = [bit for bit in range(FINGERPRINT_BITS) if mask >> bit & 1]
    return [bits_to_mask(bits[part::n_parts]) for part in range(n_parts)]


def mask_array(masks: Iterable[int]) -> Column:
    """Return the masks as an array column of longs."""
    return array(*[lit(mask).cast("long") for mask in masks])


def hamming_distance(left: Column | str, right: Column | str) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    left, right = (
        col(side) if isinstance(side, str) else side for side in (left, right)
    )
    return bit_count(left.bitwiseXOR(right))


def as_hex(fingerprint: Column | str) -> Column:
    """Format the fingerprint as an unsigned, 16-digit lowercase hex string."""
    return lower(lpad(F.hex(fingerprint), 16, "0"))


def find_verified_pairs(
    postings: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return distinct same-bucket probe/entry pairs ``low < high`` within ``radius`` bits.

    ``postings`` has one row per distinct fingerprint for each bucket that it is indexed in
    (``is_entry``) or probes (``is_probe``). ``open_bits`` is a mask of the bits that are not part
    of the ``bucket`` key.

    Buckets with more than ``max_bucket_size`` entries are split before comparison: their open bits
    are divided into ``radius + 1`` blocks, and a matching pair must agree on at least one block.
    Splitting terminates because fewer open bits allow fewer distinct fingerprints. No pair is
    missed, and no probe is compared with more than ``max_bucket_size`` entries per bucket,
    regardless of the number of near-duplicates.
    """
    if max_bucket_size < 1 << radius:
        raise ValueError("max_bucket must be at least 2 ** radius.")
    pair_dfs = []
    while True:
        postings = stage(postings)
        sizes = postings.groupBy("bucket", "open_bits").agg(
            count_if("is_entry").alias("entries"), bool_or("is_probe").alias("probed")
        )
        oversized = stage(
            sizes.filter((col("entries") > max_bucket_size) & col("probed"))
        )
        masks = [
            row.open_bits for row in oversized.select("open_bits").distinct().collect()
        ]
        if not masks:
            return union_all(
                [*pair_dfs, _compare_within_buckets(postings, radius)]
            ).distinct()
        oversized = oversized.select("bucket")
        pair_dfs.append(
            _compare_within_buckets(
                join_aggregate(postings, oversized, ["bucket"], "left_anti"), radius
            )
        )
        postings = _split_buckets(
            join_aggregate(postings, oversized, ["bucket"], "left_semi"), masks, radius
        )


def _compare_within_buckets(postings: DataFrame, radius: int) -> DataFrame:
    probes = postings.filter("is_probe").select(
        "bucket", col("fingerprint").alias("low")
    )
    entries = postings.filter("is_entry").select(
        "bucket", col("fingerprint").alias("high")
    )
    is_match = (col("low") < col("high")) & (hamming_distance("low", "high") <= radius)
    return probes.join(entries, "bucket").filter(is_match).select("low", "high")


def _split_buckets(postings: DataFrame, masks: list[int], radius: int) -> DataFrame:
    blocks = array(*[mask_array(set(split_mask(mask, radius + 1))) for mask in masks])
    bucket_blocks = map_from_arrays(mask_array(masks), blocks)[col("open_bits")]
    block = col("block")
    return (
        postings.withColumn("block", explode(bucket_blocks))
        .withColumn(
            "bucket", xxhash64("bucket", block, block.bitwiseAND(col("fingerprint")))
        )
        .withColumn("open_bits", block.bitwiseXOR(col("open_bits")))
        .drop("block")
    )
