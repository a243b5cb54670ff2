"""Warehouse storage usage and detection of partitions that need compaction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    regexp_replace,
    try_divide,
    when,
)

from tickwarden.sources.csv_formats import FORMATS
from tickwarden.storage.files import list_files
from tickwarden.storage.warehouse import TABLES, Warehouse


def compute_partition_stats(
    warehouse: Warehouse, small_file_bytes: int = 8 * 2**20
) -> DataFrame:
    """Return file counts and sizes for each partition directory of every stored table.

    ``needs_compaction`` is true for a partition with multiple small files; a single small file is
    just the remainder of a write. ``csv_bytes`` and ``compression_ratio`` compare an entire main
    table with its source files in the manifest, and are null for other tables.
    """
    relative_path = col("name")
    table_name_cases = [
        when(relative_path.startswith(f"{path}/"), table)
        for table, (path, _) in TABLES.items()
    ]
    partition_stats = (
        list_files(warehouse.spark, warehouse.root)
        .groupBy(
            coalesce(*table_name_cases).alias("table_name"),
            regexp_replace(relative_path, r"/[^/]*\z", "").alias("folder"),
        )
        .agg(
            count("*").alias("n_files"),
            count_if(col("length") < small_file_bytes).alias("n_small_files"),
            F.sum("length").alias("n_bytes"),
        )
        .filter("table_name IS NOT NULL")
    )
    target_table_cases = [
        when(csv_format.owns_file(), table) for table, csv_format in FORMATS.items()
    ]
    source_sizes = (
        warehouse["manifest"]
        .read()
        .groupBy(coalesce(*target_table_cases).alias("table_name"))
        .agg(F.sum("n_bytes").alias("csv_bytes"))
    )
    return (
        partition_stats.withColumn("needs_compaction", col("n_small_files") > 1)
        .withColumn(
            "table_bytes", F.sum("n_bytes").over(Window.partitionBy("table_name"))
        )
        .join(source_sizes, "table_name", "left")
        .withColumn("compression_ratio", try_divide("csv_bytes", "table_bytes"))
    )
