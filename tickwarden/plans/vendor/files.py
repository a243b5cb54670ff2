"""Jobs that parse the latest vendor deliveries into typed rows and build the file manifest."""

from pyspark.sql import DataFrame, SparkSession

from tickwarden.operators.deliveries import diff_deliveries, get_latest_deliveries
from tickwarden.operators.frames import union_all
from tickwarden.sources import csv_formats, folder
from tickwarden.sources.csv_formats import CsvFormat, parse_files, rejected_lines
from tickwarden.sources.manifest import build_manifest_from_lines
from tickwarden.sources.tables import read_table
from tickwarden.storage.scratch import stage_result
from tickwarden.storage.warehouse import Warehouse


def read_latest(spark: SparkSession, data_dir: str, *formats: CsvFormat) -> DataFrame:
    """Return the lines of each file's latest delivery, optionally filtered by ``formats``."""
    lines = read_table(spark, data_dir, "vendor_lines")
    if formats:
        lines = lines.filter(csv_formats.matches_any_format(formats))
    return get_latest_deliveries(lines)


def _read_files(
    spark: SparkSession, data_dir: str, out_dir: str | None, *formats: CsvFormat
) -> DataFrame:
    """Land the deliveries as CSV files, parse them, and quarantine rejected lines."""

    def land_and_parse() -> DataFrame:
        files = folder.build_inventory(
            spark, folder.land_files(read_latest(spark, data_dir, *formats))
        )
        return union_all(parse_files(files, csv_format) for csv_format in formats)

    parsed = stage_result(spark, land_and_parse)
    Warehouse.at(spark, out_dir)["quarantine_lines"].overwrite(rejected_lines(parsed))
    return parsed.drop("line_text", "reason")


def read_spot_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the daily spot files into typed rows, flagging rejected lines."""
    return _read_files(spark, data_dir, out_dir, csv_formats.SPOT_CSV)


def read_futures_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the daily wide-format futures files into typed rows, flagging rejected lines."""
    return _read_files(spark, data_dir, out_dir, csv_formats.FUTURES_CSV)


def read_option_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the option chain files, extracting the expiry from each file name."""
    return _read_files(spark, data_dir, out_dir, csv_formats.OPTIONS_CSV)


def read_aux_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the volatility index and investor flow files."""
    return _read_files(
        spark, data_dir, out_dir, csv_formats.VIX_CSV, csv_formats.FLOWS_CSV
    )


def source_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the SHA-256 checksum and size of each CSV file's latest delivery."""
    manifest = build_manifest_from_lines(read_latest(spark, data_dir))
    return Warehouse.at(spark, out_dir)["manifest"].overwrite(manifest)


def manifest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect content changes in redelivered files, so only changed files need reloading."""
    return diff_deliveries(read_table(spark, data_dir, "vendor_lines"))
