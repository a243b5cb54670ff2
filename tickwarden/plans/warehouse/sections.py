"""Serve cross-section queries and per-symbol date range queries from one storage layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tickwarden.concurrency import map_concurrently, run_concurrently
from tickwarden.operators import access
from tickwarden.operators.frames import (
    SYMBOL_DAY_KEYS,
    with_trade_date,
    union_with_label,
    deduplicate_latest,
    outer_join_aggregate,
)
from tickwarden.operators.sifting import prefilter_by_keys
from tickwarden.plans.access.lookups import read_requests
from tickwarden.plans.maintenance.stores import (
    bucketed_options,
    store_bucketed,
    symbol_bucket,
)
from tickwarden.plans.warehouse.loads import load_spot
from tickwarden.sources.tables import read_table
from tickwarden.storage.formats import create_parquet_writer
from tickwarden.storage.scratch import stage, temporary_stages
from tickwarden.storage.warehouse import Warehouse, WarehouseNotReady

_RESPONSE_KEYS = ["request_id", "symbol", "req_ts"]


class ChainStore:
    """Read-only access to the spot table and the bucketed option store under one root.

    Raises:
        WarehouseNotReady: if either has not been written.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        warehouse = Warehouse(spark, root)
        self._spot = warehouse["spot"]
        self._quotes = bucketed_options(warehouse)
        if not (self._spot.exists() and self._quotes.exists()):
            raise WarehouseNotReady(
                f"{root} lacks the spot table or the bucketed option store."
            )

    def sections(self, requests: DataFrame) -> DataFrame:
        """Return every symbol's quotes and spot close at exactly ``req_ts``, per ``request_id``.

        A symbol with a spot bar but no quote gets one row with null quote columns. Only the
        partitions for the requested dates are read.
        """
        date_bounds = access.get_date_bounds(
            self._spot.stored_days() + self._quotes.stored_days()
        )
        dated_requests = with_trade_date(
            requests.selectExpr("request_id", "req_ts", "req_ts AS ts")
        )
        dated_requests = stage(
            dated_requests.filter(col("trade_date").between(*date_bounds))
        )
        partitions = self._spot.layout.folders_of(dated_requests)
        bars, quotes = (
            _join_requests_by_time(table.read_folders(partitions), dated_requests)
            for table in (self._spot, self._quotes)
        )
        spot_closes = stage(
            deduplicate_latest(bars, _RESPONSE_KEYS, "close_px", "anomaly_code")
        )
        return outer_join_aggregate(
            quotes.select(*_RESPONSE_KEYS, "seq", *access.QUOTE_COLUMNS),
            spot_closes.toDF(*_RESPONSE_KEYS, "spot_close", "spot_code"),
            _RESPONSE_KEYS,
        )

    def ranges(self, requests: DataFrame) -> DataFrame:
        """Return quotes for each request's symbol from the ``req_ts`` date to the ``end_ts`` date.

        Only the partition for the symbol's bucket is read for each date.
        """
        stored_days = self._quotes.stored_days()
        daily_requests = stage(
            access.explode_date_ranges(requests, *access.get_date_bounds(stored_days))
        )
        bucketed_requests = daily_requests.withColumn(
            "bucket_no", symbol_bucket(col("symbol"))
        )
        quotes = self._quotes.read_folders(
            self._quotes.layout.folders_of(bucketed_requests)
        )
        # With quotes on the left, a sort-merge join buffers a day's requests, not its quotes.
        matched_df = prefilter_by_keys(quotes, daily_requests, SYMBOL_DAY_KEYS).join(
            daily_requests, SYMBOL_DAY_KEYS
        )
        return matched_df.select(*_RESPONSE_KEYS, "seq", *access.QUOTE_COLUMNS)


def _join_requests_by_time(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Join rows to requests on trade date and timestamp.

    Matching requests are staged so that Spark knows their size and can broadcast them when small,
    which avoids shuffling ``df``.
    """
    join_keys = ["trade_date", "ts"]
    return df.join(
        stage(requests.join(df.select(*join_keys).distinct(), join_keys, "left_semi")),
        join_keys,
    )


def serve_sections_and_ranges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load spot and quotes once, serve both query types to ``answers/``, and return a summary.

    Chain lookups are deduplicated into one cross-section request per timestamp, keeping the
    lowest request ID.
    """
    warehouse = Warehouse.at(spark, out_dir)
    run_concurrently(
        spark,
        lambda: load_spot(spark, data_dir, warehouse.root),
        lambda: store_bucketed(warehouse, read_table(spark, data_dir, "option_quotes")),
    )
    chain_store = ChainStore(spark, warehouse.root)
    requests_by_ts = read_requests(spark, data_dir, "get_signals").groupBy("req_ts")
    requests_by_kind = {
        "section": requests_by_ts.agg(F.min("request_id").alias("request_id")),
        "range": read_requests(spark, data_dir, "get_range"),
    }

    def write_responses(read_kind: str, requests: DataFrame) -> DataFrame:
        responses = (
            chain_store.sections(requests)
            if read_kind == "section"
            else chain_store.ranges(requests)
        )
        create_parquet_writer(responses).save(
            path := f"{warehouse.root}/answers/{read_kind}", mode="overwrite"
        )
        return spark.read.schema(responses.schema).parquet(path)

    with temporary_stages(spark):
        responses = union_with_label(
            "read_kind", map_concurrently(spark, write_responses, requests_by_kind)
        )
    return responses.groupBy(
        "read_kind", *_RESPONSE_KEYS, "spot_close", "spot_code"
    ).agg(
        count("seq").alias("n_quotes"),
        count_distinct("expiry").alias("n_expiries"),
        F.sum("close_px").alias("close_sum"),
    )
