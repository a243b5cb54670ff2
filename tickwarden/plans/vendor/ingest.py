"""End-to-end ingestion of a folder of vendor CSV files into a warehouse."""

import time
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickwarden.concurrency import run_concurrently
from tickwarden.operators.deliveries import add_arrival_offsets
from tickwarden.operators.frames import union_all
from tickwarden.plans.vendor.files import read_latest
from tickwarden.plans.warehouse.build import build_tables, reporting_failure, summarize
from tickwarden.sources import folder
from tickwarden.sources.csv_formats import (
    FORMATS,
    CsvFormat,
    matches_any_format,
    parse_files,
    rejected_lines,
)
from tickwarden.sources.manifest import build_manifest_from_files
from tickwarden.sources.tables import Markets
from tickwarden.storage.footprint import compute_partition_stats
from tickwarden.storage.scratch import new_scratch_path, stage, temporary_stages
from tickwarden.storage.warehouse import Warehouse


def ingest_folder(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> Warehouse:
    """Build a warehouse from ``spot/``, ``futures/``, ``options/`` and ``aux/`` in a source folder.

    Rejected lines are quarantined and every CSV file's checksum is recorded in the manifest.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    start_time = time.monotonic()
    with reporting_failure(warehouse), temporary_stages(spark):
        files = folder.build_inventory(spark, source_dir)
        feeds, rejected = read_files(files, FORMATS)
        *markets, flows = feeds.values()
        with warehouse.building():
            run_concurrently(
                spark,
                lambda: build_tables(
                    warehouse, Markets(*markets), flows, "ingest_folder", start_time
                ),
                lambda: warehouse["quarantine_lines"].overwrite(rejected),
                lambda: warehouse["manifest"].overwrite(
                    build_manifest_from_files(files)
                ),
            )
    return warehouse


def read_files(
    files: DataFrame, formats: Mapping[str, CsvFormat], after_seq: int = 0
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return each format's accepted lines in its raw table schema, plus all rejected lines.

    ``seq`` is assigned in file path and line number order, starting above ``after_seq``.
    """
    files_with_offsets = stage(
        add_arrival_offsets(files.filter(matches_any_format(formats.values())))
    )

    def parse_format(csv_format: CsvFormat) -> DataFrame:
        return stage(parse_files(files_with_offsets, csv_format))

    parsed = run_concurrently(
        files.sparkSession,
        *[partial(parse_format, csv_format) for csv_format in formats.values()],
    )
    feeds = {
        name: lines.filter("accepted")
        .selectExpr(
            "*", f"offset + line_no + {after_seq} AS seq", "file_path AS source_file"
        )
        .drop("file_path", "offset", "line_no", "accepted", "line_text", "reason")
        for name, lines in zip(formats, parsed, strict=True)
    }
    return feeds, union_all(map(rejected_lines, parsed))


def _ingest_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Warehouse:
    with temporary_stages(spark):
        source_dir = folder.land_files(read_latest(spark, data_dir))
        return ingest_folder(
            spark, source_dir, out_dir or new_scratch_path(spark, "warehouse")
        )


def ingest_vendor_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the latest deliveries as CSV files, build a warehouse from them, and summarize it."""
    return summarize(_ingest_deliveries(spark, data_dir, out_dir))


def storage_footprint(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the deliveries, then compare each partition's size in bytes with the source CSV."""
    return compute_partition_stats(_ingest_deliveries(spark, data_dir, out_dir))
