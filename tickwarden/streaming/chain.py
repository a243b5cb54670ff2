"""Streaming jobs that ingest option quotes and maintain the latest quote for each contract."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, max_by, struct

from tickwarden.concurrency import run_concurrently
from tickwarden.functions.anomaly import Anomaly, encode_anomalies
from tickwarden.functions.checks import check_ohlc
from tickwarden.functions.prices import PRICE_OHLC
from tickwarden.operators.chain import CONTRACT_KEYS, filter_pairable_quotes
from tickwarden.operators.frames import with_trade_date, filter_flagged, union_all
from tickwarden.operators.quarantine import (
    QUOTE_RULES,
    filter_valid_rows,
    filter_rejected_rows,
)
from tickwarden.sources.schemas import OPTION_QUOTES_SCHEMA
from tickwarden.storage.table import TableSpec
from tickwarden.storage.warehouse import build_quarantine_spec
from tickwarden.streaming.job import StreamJob
from tickwarden.streaming.replay import replay

_QUOTE_COLUMNS = ["seq", "ts", *PRICE_OHLC, "volume", "oi", "iv"]

LIVE_OPTIONS = TableSpec(
    {**OPTION_QUOTES_SCHEMA, "anomaly_code": "int", "trade_date": "date"},
    ("trade_date", "expiry"),
    ("symbol", "side", "ts", "strike", "seq"),
)
LATEST_QUOTES = TableSpec(
    {name: OPTION_QUOTES_SCHEMA[name] for name in (*CONTRACT_KEYS, *_QUOTE_COLUMNS)},
    ("expiry",),
    ("symbol", "strike", "side"),
)


class OptionIngest(StreamJob):
    """Writes each quote exactly once, to either the options table or the quarantine table.

    Flagged quotes are also copied to the anomalies table.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(spark, root)
        self.store = self.log("options", replace(LIVE_OPTIONS, compact=False))
        self.anomalies = self.log("anomalies", LIVE_OPTIONS)
        self.quarantine = self.log(
            "quarantine", build_quarantine_spec(OPTION_QUOTES_SCHEMA)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        anomaly_code = encode_anomalies({Anomaly.OHLC: check_ohlc(PRICE_OHLC)})
        validated_df = with_trade_date(
            filter_valid_rows(batch_df, QUOTE_RULES)
        ).withColumn("anomaly_code", anomaly_code)
        run_concurrently(
            self.spark,
            lambda: self.store.append(validated_df, batch_id),
            lambda: self.anomalies.append(filter_flagged(validated_df), batch_id),
            lambda: self.quarantine.append(
                filter_rejected_rows(batch_df, QUOTE_RULES), batch_id
            ),
        )

    def result(self) -> DataFrame:
        """Return the stored, flagged and quarantined row counts per symbol and source file."""
        return (
            union_all([self.store.read(), self.quarantine.read()])
            .groupBy("symbol", "source_file")
            .agg(
                count("anomaly_code").alias("n_stored"),
                count_if(col("anomaly_code") > 0).alias("n_flagged"),
                count("reason").alias("n_quarantined"),
            )
        )


class LatestChain(StreamJob):
    """Maintains the latest quote per contract. Taking the maximum makes retries idempotent."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(spark, root)
        self.contracts = self.table(
            "contracts", LATEST_QUOTES, CONTRACT_KEYS, version=["ts", "seq"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        quotes_df = filter_pairable_quotes(batch_df)
        latest_quote = max_by(struct(*_QUOTE_COLUMNS), struct("ts", "seq")).alias(
            "quote"
        )
        latest_df = (
            quotes_df.groupBy(*CONTRACT_KEYS)
            .agg(latest_quote)
            .select(*CONTRACT_KEYS, "quote.*")
        )
        self.contracts.upsert(latest_df, LATEST_QUOTES.folders_of(quotes_df))

    def result(self) -> DataFrame:
        return self.contracts.read()


def stream_ingest_options(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the option quotes as a stream and return row counts per symbol and source file."""
    return replay(OptionIngest(spark, out_dir), data_dir, "option_quotes")


def stream_latest_chain(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the option quote feed and return the latest quote for each contract."""
    return replay(LatestChain(spark, out_dir), data_dir, "option_quotes")
