"""Read a source directory as numbered lines, and land vendor deliveries in such a directory.

Files of all sizes share one code path. Building the inventory streams each file to compute its
checksum and its line-aligned splits (the ``pieces`` column). Any task can then read any split.
"""

from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    inline,
    lag,
    lit,
    posexplode,
    repeat,
    split,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickwarden.session import get_shuffle_partitions
from tickwarden.sources import raw_files
from tickwarden.sources.manifest import filter_csv_files
from tickwarden.storage.files import absolute_uri
from tickwarden.storage.scratch import stage, create_temp_dir

SPLIT_BYTES = 8 * 2**20

# Starting a Python task costs about as much as parsing this many bytes.
_MIN_TASK_BYTES = 2**20
_SPLIT_STRUCT = pa.struct(dict.fromkeys(("start", "length", "first_line"), pa.int64()))
_INVENTORY_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("file_path", "root", "name", "sha256"), pa.string()),
        **dict.fromkeys(("n_bytes", "n_lines"), pa.int64()),
        "pieces": pa.list_(_SPLIT_STRUCT),
    }
)


def land_files(lines: DataFrame) -> str:
    """Write (file_path, line_no, line_text) rows as CSV files in a temporary source directory.

    Returns the directory path. Gaps in ``line_no`` are filled with empty lines to preserve line
    numbers.
    """
    spark = lines.sparkSession
    line_no = col("line_no")
    file_window = Window.partitionBy("file_path").orderBy(line_no)
    n_missing_lines = line_no - 1 - lag(line_no, 1, 0).over(file_window)
    content = concat(
        repeat(lit("\n"), n_missing_lines.cast("int")), "line_text", lit("\n")
    )
    source_dir = create_temp_dir(spark, "source")
    write_df = (
        filter_csv_files(lines)
        .repartition(get_shuffle_partitions(spark), "file_path")
        .withColumn("content", content.cast("binary"))
        .sortWithinPartitions("file_path", line_no)
        .select("file_path", "content")
        .mapInArrow(
            partial(raw_files.write_files, absolute_uri(spark, source_dir)),
            "name string",
        )
    )
    write_df.write.format("noop").mode("append").save()
    return source_dir


def build_inventory(
    spark: SparkSession, source_dir: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return one row per CSV file under a directory, including hidden and empty files.

    Each row has ``file_path``, ``sha256``, ``n_bytes``, ``n_lines`` and the columns required by
    ``read_lines``. An unreadable file raises an error. The driver lists the top two levels (feeds
    and symbols), and executors list the rest.
    """
    root = absolute_uri(spark, source_dir)
    n_partitions = get_shuffle_partitions(spark)
    file_system = raw_files.open_folder(root)
    entries = file_system.get_file_info(fs.FileSelector(""))
    feed_dirs = [entry.path for entry in entries if entry.type == fs.FileType.Directory]
    paths = [
        entry.path
        for feed_dir in feed_dirs
        for entry in file_system.get_file_info(fs.FileSelector(feed_dir))
    ]
    paths += raw_files.filter_csv_names(entries)
    compute_metadata = partial(
        raw_files.measure_files, root, split_bytes, _INVENTORY_SCHEMA
    )
    return stage(
        spark.createDataFrame(pa.table({"name": pa.array(paths, pa.string())}))
        .mapInArrow(partial(raw_files.list_below, root), "name string")
        .repartition(n_partitions, "name")
        .mapInArrow(compute_metadata, from_arrow_schema(_INVENTORY_SCHEMA))
    )


def read_lines(inventory: DataFrame) -> DataFrame:
    """Read the non-empty lines of an inventory's files as 1-based ``line_no`` and ``line_text``.

    ``file_path`` and any columns added to the inventory are passed through to each line.
    """
    passthrough_columns = [
        "file_path",
        *(name for name in inventory.columns if name not in _INVENTORY_SCHEMA.names),
    ]
    splits = inventory.select(*passthrough_columns, "root", "name", inline("pieces"))
    schema = splits.select(
        *passthrough_columns, "first_line", lit(b"").alias("content")
    ).schema
    line_texts = split(col("content").cast("string"), "\n")
    n_bytes = inventory.agg(F.sum("n_bytes")).first()[0] or 0
    n_partitions = min(
        1 + n_bytes // _MIN_TASK_BYTES, get_shuffle_partitions(inventory.sparkSession)
    )
    return (
        splits.repartition(n_partitions, "name", "start")
        .mapInArrow(raw_files.read_ranges, schema)
        .select(
            *passthrough_columns,
            "first_line",
            posexplode(line_texts).alias("line_no", "line_text")
        )
        .where("line_text != ''")
        .selectExpr(
            *passthrough_columns, "first_line + line_no AS line_no", "line_text"
        )
    )
