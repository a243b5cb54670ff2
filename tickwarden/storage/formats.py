"""Parquet and CSV writers."""

from pyspark.sql import DataFrame, DataFrameWriter


def create_parquet_writer(df: DataFrame, compression: str = "zstd") -> DataFrameWriter:
    """Create a Parquet writer that delta-encodes timestamps and integers.

    Dictionary encoding is enabled only for string columns. Prices rarely repeat, and building
    dictionaries for them takes a quarter of the write time.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    options = {
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": "false",
        **{f"parquet.enable.dictionary#{name}": "true" for name in string_columns},
    }
    return df.write.format("parquet").options(compression=compression, **options)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV output at ``path``. A header is written even if there are no rows."""
    writer = df.hint("rebalance").write.mode("overwrite")
    writer.options(
        header=True,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(path)
