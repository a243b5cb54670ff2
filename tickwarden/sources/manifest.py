"""SHA-256 manifests of source files, for build lineage and reproducibility."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, substring_index

from tickwarden.sources.raw_files import hash_files


def filter_csv_files(df: DataFrame) -> DataFrame:
    """Keep rows whose ``file_path`` ends in ``.csv``, which excludes incomplete uploads."""
    return df.filter(col("file_path").endswith(".csv"))


def build_manifest_from_files(files: DataFrame) -> DataFrame:
    """Build a manifest from files with precomputed checksums, such as an inventory."""
    file_name = substring_index("file_path", "/", -1).alias("file_name")
    return files.select("file_path", file_name, "sha256", "n_bytes")


def build_manifest_from_lines(lines: DataFrame) -> DataFrame:
    """Build a manifest from file lines, appending a line feed to each line before hashing."""
    return build_manifest_from_files(
        filter_csv_files(lines)
        .repartition("file_path")
        .sortWithinPartitions("file_path", "line_no")
        .select(
            "file_path", concat("line_text", lit("\n")).cast("binary").alias("content")
        )
        .mapInArrow(hash_files, "file_path string, sha256 string, n_bytes bigint")
    )
