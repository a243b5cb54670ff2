"""Ordered window operations that stay parallel under key skew.

A Spark window sends all rows of a key to one task. If any key exceeds the group size limit, all
keys are therefore split into blocks of consecutive rows that are processed in parallel. Only the
few rows at block boundaries, or one subtotal per block, are combined in a later pass. Either way
the result is identical to that of a single window over the whole key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lag,
    lead,
    lit,
    struct,
    zeroifnull,
)

from tickwarden.operators.crowding import Census, choose_blocks
from tickwarden.operators.frames import union_all
from tickwarden.operators.ordering import Ordering
from tickwarden.session import get_shuffle_partitions
from tickwarden.storage.scratch import stage


@dataclass(frozen=True, eq=False)
class Series:
    """A window plan: how each key's rows are sorted, and how skewed keys are split into blocks.

    A series planned on one DataFrame can be reused on any DataFrame derived from it with the same
    key and sort columns and no more rows per key. Plan it on the one that is cheapest to scan.

    Attributes:
        keys: the partition columns.
        order: the sort columns.
        blocks: the block expressions, from fine to coarse; empty if no key is skewed.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    blocks: tuple[Column, ...] = ()

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        ordering: Ordering,
        census: Census | None = None,
    ) -> "Series":
        """Choose blocks from the feed's key statistics if conclusive, else by scanning ``df``."""
        blocks = census.blocks(keys, ordering) if census else None
        if blocks is None:
            blocks = choose_blocks(df, keys, ordering)
        return cls(tuple(keys), ordering.columns, blocks)

    @classmethod
    def uncut(cls, keys: Sequence[str], ordering: Ordering) -> "Series":
        """Create a series without blocks, for keys known to be within the group size limit."""
        return cls(tuple(keys), ordering.columns)

    def subdivide(
        self, df: DataFrame, keys: Sequence[str], ordering: Ordering
    ) -> "Series":
        """Plan a series on finer-grained keys, skipping the scan if this one has no blocks."""
        return (
            Series.plan(df, keys, ordering)
            if self.blocks
            else Series.uncut(keys, ordering)
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition and sort once if keys are not split, so windows on finer keys reuse both."""
        if self.blocks:
            return df
        return df.repartition(*self.keys).sortWithinPartitions(*self.keys, *self.order)

    def settle(self, df: DataFrame) -> DataFrame:
        """Stage an expensive input if keys are split, since every step then reads it repeatedly."""
        return stage(df) if self.blocks else df

    def slide(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
        before: int,
        after: int = 0,
    ) -> DataFrame:
        """Apply ``transform(df, window)``, a computation over a bounded sliding window.

        A row's result may depend on at most ``before`` preceding and ``after`` following rows.
        ``transform`` must preserve every row and pass through any columns it does not recognise.
        """
        if not self.blocks:
            return transform(df, self._window())

        # A row is pending (``_open``) until a pass finds all its neighbours in its block. Pending
        # rows go to the next pass, along with the boundary rows that may be their neighbours.
        window = self._window("_block")
        position_flags = {
            "_inner": _has_neighbours(window, before, after),
            "_deep": _has_neighbours(window, before + after, before + after),
        }
        results = []
        boundary_rows = df.withColumn("_open", lit(True))
        for block in self.blocks:
            partitioned = self._spread(boundary_rows, block).withColumns(position_flags)
            results.append(
                transform(partitioned, window).filter("_open AND _inner").drop("_block")
            )
            boundary_rows = partitioned.filter("NOT _deep").withColumn(
                "_open", expr("_open AND NOT _inner")
            )
        results.append(transform(boundary_rows, self._window()).filter("_open"))
        return union_all(results).drop("_open", "_block", *position_flags)

    def with_previous(self, df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Add the previous row's values. ``columns`` maps each new name to its source column."""

        def add_lags(part: DataFrame, window: WindowSpec) -> DataFrame:
            return part.withColumns(
                {name: lag(source).over(window) for name, source in columns.items()}
            )

        return self.slide(df, add_lags, before=1)

    def with_sum_before(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the sum of ``value`` over all preceding rows of the key; 0 for its first row."""
        summed = self._accumulate(df, name, value, F.sum, _null_safe_add)
        return summed.withColumn(name, zeroifnull(name))

    def with_max_before(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the maximum ``value`` over all preceding rows of the key; null for its first row."""
        return self._accumulate(df, name, value, F.max, greatest)

    def with_position(self, df: DataFrame, name: str) -> DataFrame:
        """Add a zero-based row number within each key."""
        return self.with_sum_before(df, name, lit(1))

    def with_totals(
        self, df: DataFrame, aggs: Mapping[str, Column], by: Sequence[str] = ()
    ) -> DataFrame:
        """Add group aggregates to each row, grouping by the series keys and the ``by`` columns."""
        group_keys = (*self.keys, *by)
        if not self.blocks:
            window = Window.partitionBy(*group_keys)
            return df.withColumns(
                {name: agg.over(window) for name, agg in aggs.items()}
            )
        summary = df.groupBy(*group_keys).agg(
            *[agg.alias(name) for name, agg in aggs.items()]
        )
        return _join_group_summary(df, summary, group_keys)

    def _window(self, *block_cols: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *block_cols).orderBy(*self.order)

    def _spread(self, df: DataFrame, block: Column) -> DataFrame:
        """Repartition by block with a fixed count, or AQE would coalesce compressible duplicates."""
        n_partitions = get_shuffle_partitions(df.sparkSession)
        return df.withColumn("_block", block).repartition(
            n_partitions, *self.keys, "_block"
        )

    def _accumulate(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Compute a running aggregate per block and combine it with that of all earlier blocks."""

        def running_agg(*block_cols: str) -> Column:
            preceding = self._window(*block_cols).rowsBetween(
                Window.unboundedPreceding, -1
            )
            return aggregate(value).over(preceding)

        if not self.blocks:
            return df.withColumn(name, running_agg())

        block = self.blocks[0]
        group_keys = (*self.keys, "_block")
        subtotals = (
            df.groupBy(*self.keys, block)
            .agg(
                aggregate(value).alias("_subtotal"),
                F.min(struct(*self.order)).alias("_first"),
            )
            .select(*self.keys, "_first.*", "_subtotal")
        )
        block_prefixes = (
            replace(self, blocks=self.blocks[1:])
            ._accumulate(subtotals, name, col("_subtotal"), aggregate, combine)
            .select(*self.keys, block.alias("_block"), col(name).alias("_carried"))
        )
        return (
            _join_group_summary(
                self._spread(df, block).withColumn(name, running_agg("_block")),
                block_prefixes,
                group_keys,
            )
            .withColumn(name, combine(col("_carried"), col(name)))
            .drop("_block", "_carried")
        )


def _has_neighbours(window: WindowSpec, before: int, after: int) -> Column:
    present = lit(True)
    return lag(present, before, False).over(window) & lead(present, after, False).over(
        window
    )


def _null_safe_add(one: Column, other: Column) -> Column:
    return zeroifnull(one) + zeroifnull(other)


def _join_group_summary(
    df: DataFrame, summary: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Join each group's summary row onto its rows. Null keys form a group, as in a window.

    The summary is staged so that Spark knows its size and broadcasts it if it is small.
    """
    join_key = struct(*group_keys).alias("_group")
    summary = stage(summary).select("*", join_key).drop(*group_keys)
    return df.select("*", join_key).join(summary, "_group").drop("_group")
