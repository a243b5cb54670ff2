"""Readers for the raw tables, each a Parquet file or directory with an explicit schema."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickwarden.sources.schemas import RAW_TABLE_SCHEMAS, to_ddl


class Markets(NamedTuple):
    """The three market feeds and the volatility index used to scale cross-market checks."""

    spot: DataFrame
    futures: DataFrame
    options: DataFrame
    vix: DataFrame

    def feeds(self) -> dict[str, DataFrame]:
        """Return the three market feeds, keyed by name."""
        return {"spot": self.spot, "futures": self.futures, "options": self.options}


FEED_TABLES = {
    "spot": "spot_bars",
    "futures": "futures_bars",
    "options": "option_quotes",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table at ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(to_ddl(RAW_TABLE_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named raw tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the spot, futures and options tables, keyed by feed name."""
    return {
        feed: read_table(spark, data_dir, name) for feed, name in FEED_TABLES.items()
    }


def read_markets(spark: SparkSession, data_dir: str) -> Markets:
    """Read the market feeds and volatility index required by the cross-market checks."""
    return Markets(
        **read_feeds(spark, data_dir), vix=read_table(spark, data_dir, "vol_index")
    )


def read_calendar_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a trading calendar from a CSV file with a header.

    Malformed lines raise an error so that they are not mistaken for non-trading days.
    """
    return spark.read.schema(to_ddl(RAW_TABLE_SCHEMAS["trading_calendar"])).csv(
        path, header=True, mode="FAILFAST"
    )
