"""Parquet tables with a declared schema, partitioning and sort order."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, struct

from tickwarden.concurrency import run_concurrently
from tickwarden.operators.sifting import split_by_keys
from tickwarden.sources.schemas import Schema, to_ddl
from tickwarden.storage import files
from tickwarden.storage.formats import create_parquet_writer
from tickwarden.storage.scratch import stage


@dataclass(frozen=True)
class TableSpec:
    """The schema and physical layout of a table.

    Attributes:
        schema: all columns, including partition columns.
        folders: the partition columns.
        order: the sort columns within each file.
        compact: whether to rebalance rows into fewer files. Unnecessary when the input is already
            roughly clustered by day, as in a stream or a raw feed.
        ranged: whether to range-partition each partition's files by the sort columns, so that a
            lookup can skip all but one. Computing the range boundaries costs an extra pass.
        group_rows: the maximum rows per row group, the smallest unit that a lookup has to read.
        file_rows: the maximum rows per file; 0 for no limit.
    """

    schema: Schema
    folders: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    compact: bool = True
    ranged: bool = False
    group_rows: int = 65_536
    file_rows: int = 0

    def cast(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and cast them to its types. Prices are downcast here."""
        return df.selectExpr(
            *[
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.schema.items()
            ]
        )

    def folder_name(self) -> Column:
        """Return a row's relative partition path. Partition values must not require escaping."""
        parts = [
            concat(lit(f"{name}="), col(name).cast("string")) for name in self.folders
        ]
        return concat_ws("/", *parts)

    def folders_of(self, df: DataFrame) -> list[str]:
        """The names of the folders that ``rows`` belong in, such as ``trade_date=2026-03-23``."""
        partitions_df = df.select(*self.folders).distinct().select(self.folder_name())
        return sorted(partition for (partition,) in partitions_df.collect())

    def arrange(self, df: DataFrame) -> DataFrame:
        """Cast, repartition and sort ``df`` for writing, as configured by this spec.

        Rebalancing writes a small partition as one file and splits a large one across many tasks.
        """
        df = self.cast(df)
        sort_cols = (*self.folders, *self.order)
        if self.ranged:
            df = df.repartitionByRange(*sort_cols)
        elif self.compact:
            df = df.hint("rebalance", *self.folders)
        return df.sortWithinPartitions(*sort_cols) if sort_cols else df


@dataclass(frozen=True)
class Table:
    """A Parquet table defined by a path and a ``TableSpec``. Supports one writer at a time."""

    spark: SparkSession
    path: str
    layout: TableSpec

    def exists(self) -> bool:
        """Return whether the table has ever been written to."""
        return files.exists(self.spark, self.path)

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.spark.range(0).selectExpr(
            *[
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in self.layout.schema.items()
            ]
        )

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return self._scan(self.path) if self.exists() else self.empty()

    def stored_days(self) -> list[date]:
        """Return the sorted ``trade_date`` partition values without opening any files."""
        partition_cols = self.layout.folders[
            : self.layout.folders.index("trade_date") + 1
        ]
        paths = files.list_matching_paths(
            self.spark, self.path, "/".join(f"{name}=*" for name in partition_cols)
        )
        return sorted({date.fromisoformat(path.rpartition("=")[2]) for path in paths})

    def read_folders(self, partitions: Sequence[str]) -> DataFrame:
        """Read the given partitions without listing any other partition directories."""
        paths = [f"{self.path}/{partition}" for partition in partitions]
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        return self._scan(self.path, existing_paths) if existing_paths else self.empty()

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table, including files from interrupted writes, and read it back."""
        self._write(df, "static")
        return self._scan(self.path)

    def overwrite_folders(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Use this when ``df`` can be recomputed without this table; otherwise use ``revise``.
        """
        self._write(df, "dynamic")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table as new files."""
        self._writer(df).save(self.path, mode="append")

    def replace_rows(
        self, old_df: DataFrame, new_df: DataFrame, pruning_keys: Sequence[str] = ()
    ) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``. Neither may contain duplicates.

        Only partitions where the two differ are rewritten. If the changes are concentrated in a few
        values of ``pruning_keys``, stored rows with other values are kept without being compared.
        """
        columns = list(self.layout.schema)
        signed_dfs = [
            self.layout.cast(df).withColumn("_sign", lit(sign))
            for df, sign in ((old_df, -1), (new_df, 1))
        ]
        net_df = (
            signed_dfs[0]
            .union(signed_dfs[1])
            .groupBy(*columns)
            .agg(F.sum("_sign").alias("_sign"))
        )
        changes_df = stage(net_df.filter("_sign != 0"))
        if partitions := self.layout.folders_of(changes_df):
            deletes_df, inserts_df = (
                changes_df.filter(f"_sign {op} 0").drop("_sign") for op in "<>"
            )
            stored_df = self.read_folders(partitions)
            row_struct = struct(*columns)
            candidates_df, unaffected_df = (
                split_by_keys(stored_df, deletes_df, pruning_keys)
                if pruning_keys
                else (stored_df, self.empty())
            )
            retained_df = candidates_df.join(
                deletes_df.select(row_struct.alias("_row")),
                row_struct == col("_row"),
                "left_anti",
            )
            self.revise(unaffected_df.union(retained_df).union(inserts_df), partitions)

    def revise(self, df: DataFrame, partitions: Sequence[str]) -> None:
        """Overwrite the given partitions with their rows from ``df``, which may read this table.

        Overwriting partitions is not atomic, so the new rows first go to a write-ahead journal that
        readers do not see. If the overwrite is interrupted, ``recover`` completes it from there.
        """
        in_target_partitions = self.layout.folder_name().isin(list(partitions))
        self._save_journal(self.layout.cast(df).filter(in_target_partitions))
        files.write_text_file(
            self.spark, self._journal_folders, json.dumps(list(partitions))
        )
        self.recover()

    def recover(self) -> None:
        """Apply any overwrite pending in the journal. Call this before reading rows to revise."""
        partitions = json.loads(
            files.read_text_file(self.spark, self._journal_folders) or "[]"
        )
        if not partitions:
            return
        journal_df = self._scan(self._journal_rows)
        written_partitions, _ = run_concurrently(
            self.spark,
            lambda: self.layout.folders_of(journal_df),
            lambda: self.overwrite_folders(journal_df),
        )
        for partition in set(partitions).difference(written_partitions):
            empty_df = self.empty().drop(*self.layout.folders)
            create_parquet_writer(empty_df).save(
                f"{self.path}/{partition}", mode="overwrite"
            )
        files.write_text_file(self.spark, self._journal_folders, "[]")
        self._save_journal(self.empty())

    def _save_journal(self, df: DataFrame) -> None:
        create_parquet_writer(df, "snappy").save(self._journal_rows, mode="overwrite")

    @property
    def _journal(self) -> str:
        """The journal path. Unpartitioned tables are fully overwritten, so theirs is external."""
        parent, _, name = self.path.rpartition("/")
        return (
            f"{self.path}/_journal"
            if self.layout.folders
            else f"{parent}/_journal/{name}"
        )

    @property
    def _journal_rows(self) -> str:
        return f"{self._journal}/rows"

    @property
    def _journal_folders(self) -> str:
        return f"{self._journal}/folders.json"

    def _scan(self, base_path: str, paths: Sequence[str] = ()) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.layout.schema)).option(
            "basePath", base_path
        )
        return reader.parquet(*(paths or [base_path])).selectExpr(*self.layout.schema)

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        self._writer(df).save(
            self.path, mode="overwrite", partitionOverwriteMode=overwrite_mode
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = create_parquet_writer(self.layout.arrange(df)).partitionBy(
            *self.layout.folders
        )
        writer = writer.option("parquet.block.row.count.limit", self.layout.group_rows)
        return writer.option("maxRecordsPerFile", self.layout.file_rows)
