"""The base class for streaming jobs, and append and upsert sinks with exactly-once semantics."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tickwarden.storage import files
from tickwarden.storage.scratch import new_scratch_path, temporary_stages
from tickwarden.storage.table import TableSpec, Table

COMPACTION_MIN_FILES = 16


def build_pruning_filters(df: DataFrame, time_col: str) -> tuple[list[str], Column]:
    """Return the date partitions of ``df`` and a predicate for each day's ``time_col`` range.

    The predicate is pushed down to the scan, so Parquet statistics skip files from other batches.
    """
    ranges_df = df.groupBy("trade_date").agg(
        F.min(time_col).cast("string"), F.max(time_col).cast("string")
    )
    day_ranges = sorted(ranges_df.collect())
    predicates = [
        f"{time_col} BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end}'"
        for _, start, end in day_ranges
    ]
    return [f"trade_date={day}" for day, _, _ in day_ranges], expr(
        " OR ".join(predicates) or "false"
    )


class BatchLog:
    """An append-only table partitioned by batch ID, so a retried batch overwrites its own rows."""

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec) -> None:
        schema = {**layout.schema, "batch_id": "bigint"}
        partition_cols = (*layout.folders, "batch_id")
        self._table = Table(
            spark, path, replace(layout, schema=schema, folders=partition_cols)
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of one batch."""
        self._table.overwrite_folders(df.withColumn("batch_id", lit(batch_id)))

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self._table.read().drop("batch_id")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch. The log must be partitioned by ``batch_id`` only."""
        return self._table.read_folders([f"batch_id={batch_id}"]).drop("batch_id")

    def read_before(self, batch_id: int, partitions: Sequence[str]) -> DataFrame:
        """Read the rows written to the given partitions by batches before ``batch_id``."""
        df = self._table.read_folders(partitions)
        return df.filter(col("batch_id") < batch_id).drop("batch_id")


class VersionedTable:
    """A merge-on-read table: upserts append, and reads return the highest ``version`` per key.

    A batch writes only its changed rows, and retries are idempotent. A partition with many files
    is compacted whenever its size has doubled, so the amortized cost per row is constant.
    """

    def __init__(
        self, table: Table, keys: Sequence[str], version: Sequence[str]
    ) -> None:
        self._table = table
        self._keys = keys
        self._version = version

    def upsert(self, df: DataFrame, partitions: Sequence[str]) -> None:
        """Append new and updated rows, then compact the ``partitions`` they belong to if needed."""
        self._table.recover()
        self._table.append(df)
        if partitions_to_compact := list(filter(self._is_overgrown, partitions)):
            self.compact(partitions_to_compact)

    def compact(self, partitions: Sequence[str]) -> None:
        """Rewrite the given partitions, keeping only the latest row for each key."""
        spark = self._table.spark
        self._table.revise(self.read_folders(partitions), partitions)
        for partition in partitions:
            _, n_bytes = files.get_disk_usage(spark, f"{self._table.path}/{partition}")
            files.write_text_file(spark, self._size_note(partition), str(n_bytes))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._table.read())

    def read_folders(
        self, partitions: Sequence[str], condition: Column | str = "true"
    ) -> DataFrame:
        """Return the latest rows in the given partitions that match ``condition``.

        Only the writing job may call this, as it runs recovery. The condition must only reference
        columns that do not change between versions.
        """
        self._table.recover()
        return self._newest(self._table.read_folders(partitions).filter(condition))

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*df.columns), struct(*self._version))
        return df.groupBy(*self._keys).agg(latest_row.alias("row")).select("row.*")

    def _is_overgrown(self, partition: str) -> bool:
        spark = self._table.spark
        path = f"{self._table.path}/{partition}"
        n_files, n_bytes = (
            files.get_disk_usage(spark, path) if files.exists(spark, path) else (0, 0)
        )
        compacted_bytes = int(
            files.read_text_file(spark, self._size_note(partition)) or 0
        )
        return n_files >= COMPACTION_MIN_FILES and n_bytes >= 2 * compacted_bytes

    def _size_note(self, partition: str) -> str:
        return f"{self._table.path}/{partition}/_COMPACTED_BYTES"


class StreamJob(ABC):
    """A streaming job with tables and a checkpoint under ``root`` (default: a new scratch path)."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or new_scratch_path(spark, "stream")

    def combine(self, *streams: DataFrame) -> DataFrame:
        """Combine the input streams into the single stream that the job consumes."""
        (stream,) = streams
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. After a failure, it is retried with the same rows and ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_stages(self.spark):
                self.process(batch_df, batch_id)

        writer = self.combine(*streams).writeStream.foreachBatch(process_batch)
        writer = writer.option("checkpointLocation", f"{self.root}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def table(
        self, name: str, layout: TableSpec, keys: Sequence[str], version: Sequence[str]
    ) -> VersionedTable:
        """Return a table under the job's root that supports upserts."""
        return VersionedTable(
            Table(self.spark, f"{self.root}/{name}", layout), keys, version
        )

    def log(self, name: str, layout: TableSpec) -> BatchLog:
        """Return an append-only table under the job's root."""
        return BatchLog(self.spark, f"{self.root}/{name}", layout)
