"""Detect data skew and choose how to split hot keys across tasks.

These statistics only affect plan selection. Every plan reads all rows and returns the same result.
Sizes are measured in rows rather than bytes because duplicates compress to almost nothing on disk.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from tickwarden.operators.frames import STRIKE_KEYS, SYMBOL_DAY_KEYS, with_trade_date
from tickwarden.operators.ordering import ARRIVAL_ORDER, Ordering
from tickwarden.session import get_shuffle_partitions

MAX_GROUP_ROWS_KEY = "spark.tickwarden.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Target sample size for a block at the row limit, used to estimate block sizes.
_SAMPLES_PER_BLOCK = 1_000
# Approximate number of boundary rows per block.
_BOUNDARY_ROWS = 10


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


@dataclass(frozen=True)
class Census:
    """Group size statistics for a market feed, collected in one pass and shared across a job.

    They are enough to choose every plan regardless of history length. A step only collects its
    own statistics when a single day exceeds the row limit.

    Attributes:
        largest: the maximum row count per symbol, per symbol and day, and per strike.
        seq_span: the widest range of arrival sequence numbers within a symbol.
    """

    limit: int
    largest: Mapping[frozenset[str], int]
    seq_span: float

    @classmethod
    def take(cls, feed: DataFrame, counter: str = "seq") -> "Census":
        """Collect statistics over the feed's rows with a non-null timestamp."""
        groupings = [["symbol"], SYMBOL_DAY_KEYS]
        if "strike" in feed.columns:
            groupings.append(STRIKE_KEYS)
        hashes = ", ".join(f"xxhash64({', '.join(keys)})" for keys in groupings)
        stats = (
            with_trade_date(feed)
            .selectExpr(
                f"posexplode(array({hashes})) AS (grouping, key)", f"{counter} AS seq"
            )
            .groupBy("grouping", "key")
            .agg(expr("count(*) AS size"), expr("double(max(seq)) - min(seq) AS span"))
            .groupBy("grouping")
            .max("size", "span")
            .collect()
        )
        size_by_index = {index: size for index, size, _ in stats}
        max_sizes = {
            frozenset(keys): size_by_index.get(index, 0)
            for index, keys in enumerate(groupings)
        }
        return cls(
            get_max_group_rows(feed.sparkSession),
            max_sizes,
            max([0, *(row[2] for row in stats)]),
        )

    def fits(self, keys: Sequence[str]) -> bool:
        """Return whether every group for these keys is known to be within the row limit."""
        implied_keys = {*keys, "trade_date"} if "ts" in keys else set(keys)
        return any(
            size <= self.limit
            for grouping, size in self.largest.items()
            if grouping <= implied_keys
        )

    def blocks(
        self, keys: Sequence[str], ordering: Ordering
    ) -> tuple[Column, ...] | None:
        """Return block expressions like ``choose_blocks``, or None if the counts are inconclusive."""
        if self.fits(keys):
            return ()
        block_exprs = ordering.cuts(self.limit)
        if ordering == ARRIVAL_ORDER:
            boundary_counts = [
                _BOUNDARY_ROWS * self.seq_span / self.limit**power for power in (1, 2)
            ]
            return tuple(reversed(block_exprs))[
                : 1 + sum(count > self.limit for count in boundary_counts)
            ]
        if ordering.columns[0] == "ts" and self.fits([*keys, "trade_date"]):
            return (block_exprs[0],)
        return None


def is_skewed(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key exceeds the row limit."""
    largest_group = df.groupBy(xxhash64(*keys)).count().orderBy(desc("count")).first()
    return largest_group is not None and largest_group["count"] > get_max_group_rows(
        df.sparkSession
    )


def choose_blocks(
    df: DataFrame, keys: Sequence[str], ordering: Ordering
) -> tuple[Column, ...]:
    """Choose expressions that partition each key into blocks, ordered fine to coarse, in one pass.

    The first is the coarsest whose blocks fit the row limit. Coarser ones follow as long as a key's
    boundary rows would still exceed it. The result is empty if every key is within the limit.
    """
    limit = get_max_group_rows(df.sparkSession)
    block_exprs = ordering.cuts(limit)
    sample_fraction = min(1.0, _SAMPLES_PER_BLOCK / limit)
    block_size = col("count") / sample_fraction
    # A block sampled only once may represent many tiny blocks made up entirely of boundary rows.
    boundary_size = when(col("count") == 1, block_size).otherwise(
        least(block_size, lit(_BOUNDARY_ROWS))
    )
    single_block = lit(0).cast("long")
    blocks = posexplode(array(single_block, *map(xxhash64, block_exprs))).alias(
        "level", "block"
    )
    estimates = (
        df.sample(fraction=sample_fraction, seed=0)
        .select(xxhash64(*keys).alias("key"), blocks)
        .groupBy("level", "key", "block")
        .count()
        .groupBy("level", "key")
        .agg(F.max(block_size).alias("largest"), F.sum(boundary_size).alias("seams"))
        .groupBy("level")
        .agg(F.max("largest").alias("largest"), F.max("seams").alias("seams"))
        .collect()
    )
    selected: tuple[Column, ...] = ()
    for level, max_block_size, boundary_rows in sorted(estimates):
        if level:
            selected = (
                (block_exprs[level - 1], *selected)
                if boundary_rows > limit
                else (block_exprs[level - 1],)
            )
        if max_block_size <= limit:
            break
    return selected


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], size_col: str
) -> DataFrame:
    """Inner join with salting to spread high-fan-out keys across tasks.

    Adaptive query execution cannot detect these keys because only their output is large. On both
    sides, ``size_col`` holds the key's estimated output row count, or null if it is small.
    """
    n_partitions = get_shuffle_partitions(left.sparkSession)
    target_salts = ceil(
        coalesce(size_col, lit(1)) / get_max_group_rows(left.sparkSession)
    )
    n_salts = least(target_salts, lit(n_partitions)).cast("int")
    left = left.withColumn("_salt", pmod(F.hash(*left.columns), n_salts))
    right = right.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    left, right = (
        df.drop(size_col).repartition(n_partitions, *keys, "_salt")
        for df in (left, right)
    )
    return left.join(right, [*keys, "_salt"]).drop("_salt")
