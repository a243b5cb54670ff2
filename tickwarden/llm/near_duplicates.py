"""Near-duplicate documents: SimHash over word shingles, linked within a few differing bits."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from tickwarden.llm.batches import annotate
from tickwarden.llm.components import connected_components
from tickwarden.llm.hamming import FINGERPRINT_BITS, MAX_BUCKET_SIZE
from tickwarden.llm.pigeonhole import find_pigeonhole_pairs
from tickwarden.llm.tables import row_key, unique_column_name
from tickwarden.operators.frames import join_aggregate, top_n_per_key
from tickwarden.storage.scratch import stage, stage_result

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def shingle_simhash(text: bytes, shingle_words: int = 3) -> int:
    """The signed fingerprint whose bits are those set in over half of the shingles' XXH64 hashes.

    Words are separated by ASCII white space, and only A to Z are lowered. Repeated shingles count
    each time. A text of fewer words is one shingle, and one without words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    ones = np.zeros(FINGERPRINT_BITS, np.int64)
    for first in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[first : first + _SHINGLES_PER_BATCH].view(np.uint8))
        ones += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes)).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and the
    component is named after the smallest id that chains of links reach. Null and empty texts have
    fingerprint 0 and link like any other. Rows are taken one by one, whether or not their ids
    repeat. A null id names no component, so one of only null ids is null. Other columns are unused.
    """
    signed = _compute_fingerprints(docs, shingle_words)
    groups = _cluster_fingerprints(signed, max_distance, max_bucket)
    return join_aggregate(signed, groups, ["fingerprint"]).select(
        "key.doc_id", "fingerprint", col("leader.key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Exactly one row, unchanged, of each group that ``near_duplicate_groups`` finds.

    It is the one with the smallest id, null ids coming last. Hashes of the rows break ties.
    """
    groups = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance, max_bucket
    )
    key, tie, rank = (unique_column_name(docs, name) for name in ("key", "tie", "rank"))
    # Read back from Parquet, the hash counts as nullable. The cast that this puts on the other side
    # of the join would shuffle the texts a second time.
    leader = struct(
        "leader.key.doc_id", zeroifnull("leader.key.text_hash").alias("text_hash")
    )
    leaders = groups.filter("fingerprint = root").select(leader.alias(key))
    keyed = docs.select(
        "*", row_key().alias(key), xxhash64(to_json(struct("*"))).alias(tie)
    )
    once = top_n_per_key(keyed, [key], [col(tie)], 1, rank)
    return once.join(leaders, key, "left_semi").drop(key, tie, rank)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def describe(texts: pa.Array) -> dict[str, list[int]]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return {
            "fingerprint": [shingle_simhash(text, shingle_words) for text in encoded]
        }

    keyed = docs.select(row_key().alias("key"), "text")
    return stage(annotate(keyed, describe, "fingerprint long").drop("text"))


def _cluster_fingerprints(
    signed: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """For each distinct fingerprint, its component's least fingerprint and first row."""

    def with_roots() -> DataFrame:
        seniority = struct(isnull("key.doc_id").alias("lacks_id"), "key")
        distinct = stage(
            signed.groupBy("fingerprint").agg(F.min(seniority).alias("leader"))
        )
        roots = connected_components(
            find_pigeonhole_pairs(distinct, max_distance, max_bucket)
        )
        joined = distinct.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
        return joined.withColumn("root", coalesce("root", "fingerprint"))

    rooted = stage_result(signed.sparkSession, with_roots)
    leaders = rooted.groupBy("root").agg(F.min("leader").alias("leader"))
    return join_aggregate(rooted.drop("leader"), leaders, ["root"])
