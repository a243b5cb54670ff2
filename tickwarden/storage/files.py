"""File operations missing from the DataFrame API, for any file system configured in Spark."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substr, url_decode


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the path qualified with its scheme and authority, as in Spark's file listings."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the relative ``name`` and the ``length`` of each file visible to Spark."""
    files_df = spark.read.format("binaryFile").load(directory, recursiveFileLookup=True)
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    relative_path = substr(path, lit(len(absolute_uri(spark, directory)) + 2))
    return files_df.select(relative_path.alias("name"), "length")


def list_matching_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``directory``."""
    escaped_dir = re.sub(r"[][{}*?\\]", r"\\\g<0>", directory)
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{escaped_dir}/{pattern}")
    depth = pattern.count("/") + 1
    paths = [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def get_disk_usage(spark: SparkSession, directory: str) -> tuple[int, int]:
    """Return the number of files under a directory and their total size in bytes."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory. The destination must not already exist."""
    file_system, source_path = resolve_hadoop_path(spark, source)
    _, destination_path = resolve_hadoop_path(spark, destination)
    file_system.mkdirs(destination_path.getParent())
    if file_system.exists(destination_path) or not file_system.rename(
        source_path, destination_path
    ):
        raise OSError(f"Cannot move {source} to {destination}.")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a single file, overwriting any existing content."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a file written by ``write_text_file``, or return None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
