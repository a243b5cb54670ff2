"""Bloom filtering to remove non-matching rows before a join's shuffle.

The other side's join keys are hashed into a fixed-size bitmap, which can be broadcast regardless of
key count. The filter has no false negatives but allows false positives, so an exact join follows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

# A 4 MB bitmap with two bits set per key. At a million keys, the false positive rate is about 0.5%.
BITMAP_WORDS = 1 << 19


def split_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose keys may be in ``wanted`` and the rest, shuffling neither.

    Rows with equal keys, including nulls, stay together. ``wanted`` should be cheap to rescan.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod({hash_sql}, {BITMAP_WORDS})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {n}) & 63))" for n in (32, 40)
        )
    )
    cast_keys = wanted.select(
        *[col(key).cast(rows.schema[key].dataType) for key in keys]
    )
    bitmap = broadcast(
        cast_keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return rows.join(bitmap, might_match, "left_semi"), rows.join(
        bitmap, might_match, "left_anti"
    )


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose keys occur in ``wanted``, possibly with a few false positives."""
    return split_by_keys(rows, wanted, keys)[0]
