"""Compact the small files from intraday loads into large, sorted files with small row groups."""

from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hour,
    lit,
    minute,
    pmod,
    posexplode,
    regexp_extract,
    row_number,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickwarden.concurrency import run_concurrently
from tickwarden.operators.frames import with_trade_date
from tickwarden.operators.ordering import Ordering, order_by_sequence
from tickwarden.operators.quarantine import QUOTE_RULES, filter_valid_rows
from tickwarden.operators.series import Series
from tickwarden.plans.warehouse.steps import store_quarantine
from tickwarden.session import get_shuffle_partitions
from tickwarden.sources.raw_files import open_folder
from tickwarden.sources.schemas import OPTION_QUOTES_SCHEMA
from tickwarden.sources.tables import read_table
from tickwarden.storage import files
from tickwarden.storage.scratch import temporary_stages
from tickwarden.storage.table import TableSpec, Table
from tickwarden.storage.warehouse import Warehouse

ROWS_PER_ROW_GROUP = 2_048
TARGET_FILE_BYTES = 750 * 10**6

_SCHEMA = {**OPTION_QUOTES_SCHEMA, "trade_date": "date"}
_PARTITION_COLUMNS = ("trade_date", "expiry")
_SORT_COLUMNS = ("symbol", "side", "ts", "strike", "seq")
_HOURS_PER_DAY = 24

_ROW_GROUP_FIELDS = {
    **dict.fromkeys(("n_rows", "first_seq", "last_seq"), pa.int64()),
    **dict.fromkeys(("min_symbol", "max_symbol"), pa.string()),
    **dict.fromkeys(("min_ts", "max_ts"), pa.timestamp("us")),
}
_FIRST_ROW_FIELDS = zip(
    _SORT_COLUMNS,
    (pa.string(), pa.string(), pa.timestamp("us"), pa.int64(), pa.int64()),
)
_FILE_METADATA_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "first": pa.struct(_FIRST_ROW_FIELDS),
        "groups": pa.list_(pa.struct(_ROW_GROUP_FIELDS)),
    }
)


def _split_expressions(limit: int) -> list[Column]:
    prefixes = [
        struct(*_SORT_COLUMNS[:length]) for length in range(2, len(_SORT_COLUMNS))
    ]
    return prefixes + order_by_sequence(*_SORT_COLUMNS).cuts(limit)


class HourlyLayout(TableSpec):
    """Layout produced by intraday loads, with at most one hour of data per file."""

    def arrange(self, df: DataFrame) -> DataFrame:
        partitions_per_hour = max(
            get_shuffle_partitions(df.sparkSession) // _HOURS_PER_DAY, 1
        )
        partition_id = hour("ts") + _HOURS_PER_DAY * pmod(
            F.hash(*self.folders, minute("ts")), lit(partitions_per_hour)
        )
        return self.cast(df).repartitionById(
            _HOURS_PER_DAY * partitions_per_hour, partition_id
        )


class CompactLayout(TableSpec):
    """Layout that splits each sorted partition into files of ``file_rows`` rows plus a remainder."""

    def arrange(self, df: DataFrame) -> DataFrame:
        df = self.cast(df)
        partition_series = Series.plan(
            df, self.folders, Ordering(_SORT_COLUMNS, _split_expressions)
        )
        indexed_df = partition_series.with_position(df, "place")
        repartitioned_df = indexed_df.repartition(
            *self.folders, expr(f"place div {self.file_rows}")
        )
        return repartitioned_df.drop("place").sortWithinPartitions(
            *self.folders, *_SORT_COLUMNS
        )


HOURLY_OPTIONS_LAYOUT = HourlyLayout(_SCHEMA, _PARTITION_COLUMNS)
COMPACT_OPTIONS_LAYOUT = CompactLayout(
    _SCHEMA, _PARTITION_COLUMNS, _SORT_COLUMNS, group_rows=ROWS_PER_ROW_GROUP
)


def compact_option_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the quotes as hourly files, compact the table, and list the resulting row groups."""
    warehouse = Warehouse.at(spark, out_dir)
    quotes = read_table(spark, data_dir, "option_quotes")
    table = Table(spark, f"{warehouse.root}/intraday_options", HOURLY_OPTIONS_LAYOUT)
    run_concurrently(
        spark,
        lambda: table.overwrite(
            with_trade_date(filter_valid_rows(quotes, QUOTE_RULES))
        ),
        lambda: store_quarantine(warehouse, "options", quotes),
    )
    compact_store(spark, table.path)
    return list_row_groups(spark, table.path)


def compact_store(
    spark: SparkSession, table_dir: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite every (trade_date, expiry) partition of a table into files of about ``file_bytes``.

    Row size is estimated from the existing files. Partitions are swapped through the table's
    journal, so an interrupted compaction is safe to rerun.
    """
    table = Table(spark, table_dir, HOURLY_OPTIONS_LAYOUT)
    table.recover()
    if not (n_rows := table.read().count()):
        return
    bytes_per_row = (
        files.list_files(spark, table_dir).agg(F.sum("length")).first()[0] / n_rows
    )
    rows_per_file = ROWS_PER_ROW_GROUP * max(
        round(file_bytes / bytes_per_row / ROWS_PER_ROW_GROUP), 1
    )
    compacted_table = replace(
        table, layout=replace(COMPACT_OPTIONS_LAYOUT, file_rows=rows_per_file)
    )
    with temporary_stages(spark):
        compacted_table.revise(
            table.read(),
            files.list_matching_paths(spark, table_dir, "trade_date=*/expiry=*"),
        )


def list_row_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """List the physical Parquet row groups of a compacted table, numbered per partition."""
    root_uri = files.absolute_uri(spark, table_dir)

    # These functions are nested so they are serialized to the executors rather than imported there.
    def summarize_row_group(row_group: pa.Table) -> tuple:
        bounds = [
            agg_fn(row_group[name]).as_py()
            for name in ("symbol", "ts")
            for agg_fn in (pc.min, pc.max)
        ]
        return (
            len(row_group),
            row_group["seq"][0].as_py(),
            row_group["seq"][-1].as_py(),
            *bounds,
        )

    def read_file_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_folder(root_uri)
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            with pq.ParquetFile(name, filesystem=filesystem) as file:
                (first_row,) = (
                    file.read_row_group(0, _SORT_COLUMNS).slice(0, 1).to_pylist()
                )
                group_indices = range(file.num_row_groups)
                group_stats = [
                    summarize_row_group(file.read_row_group(index, _SORT_COLUMNS))
                    for index in group_indices
                ]
            yield pa.record_batch(
                [[name], [first_row], [group_stats]], schema=_FILE_METADATA_SCHEMA
            )

    partition_cols = {
        name: regexp_extract("name", f"{name}=([^/]+)/", 1).cast("date")
        for name in _PARTITION_COLUMNS
    }
    file_window = Window.partitionBy(*_PARTITION_COLUMNS).orderBy("first")
    position_cols = {
        "file_no": row_number().over(file_window) - 1,
        "groups_before": F.sum(size("groups")).over(file_window) - size("groups"),
    }
    return (
        files.list_files(spark, table_dir)
        .where(col("name").startswith("trade_date="))
        .repartition(get_shuffle_partitions(spark), "name")
        .mapInArrow(
            read_file_stats,
            from_arrow_schema(_FILE_METADATA_SCHEMA, prefer_timestamp_ntz=True),
        )
        .withColumns(partition_cols)
        .withColumns(position_cols)
        .select(
            *_PARTITION_COLUMNS,
            *position_cols,
            posexplode("groups").alias("number", "group"),
        )
        .selectExpr(
            *_PARTITION_COLUMNS,
            "groups_before + number AS group_no",
            "group.*",
            "file_no",
        )
    )
