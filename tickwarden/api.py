"""Read-only query API for a fully built warehouse."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tickwarden.functions.clock import date_of, minutes
from tickwarden.operators import access
from tickwarden.operators.frames import SYMBOL_TS_KEYS
from tickwarden.operators.legs import LEGS, select_futures_leg
from tickwarden.operators.sifting import prefilter_by_keys
from tickwarden.storage.warehouse import Warehouse

_REQUEST_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("request_id", "batch_id"), pa.int64()),
        "symbol": pa.string(),
        **dict.fromkeys(("req_ts", "end_ts"), pa.timestamp("us")),
    }
)


class MarketData:
    """Single and bulk lookups against the warehouse views.

    Only the requested date partitions are read. Timestamps are exchange-local. A lookup with no
    matches returns an empty DataFrame with the usual schema.

    Raises:
        WarehouseNotReady: if there is no warehouse at the path or its last build did not finish.
    """

    def __init__(self, spark: SparkSession, warehouse_dir: str) -> None:
        self._spark = spark
        warehouse = Warehouse(spark, warehouse_dir)
        self._views = warehouse.open_views()
        self._days = [
            day for name in ("spot", "options") for day in warehouse[name].stored_days()
        ]

    def answer(self, api_name: str, requests: DataFrame) -> DataFrame:
        """Run a bulk lookup for one API. ``requests`` must have the ``access_requests`` schema."""
        if api_name == "get_range":
            date_bounds = requests.agg(
                F.min(date_of("req_ts")), F.max(date_of("end_ts"))
            ).first()
            return self._answer(
                api_name, requests, col("trade_date").between(*date_bounds)
            )
        lookback_start = col("req_ts") - minutes(access.LOOKBACK_MINUTES)
        lookback_dates = array(date_of(lookback_start), date_of("req_ts"))
        dates_df = requests.select(explode(lookback_dates).alias("day"))
        in_range_df = dates_df.where(
            col("day").between(*access.get_date_bounds(self._days))
        )
        requested_dates = [day for (day,) in in_range_df.distinct().collect()]
        return self._answer(api_name, requests, col("trade_date").isin(requested_dates))

    def get_price(self, symbol: str, ts: datetime) -> DataFrame:
        """Return the spot bar and both futures legs at exactly ``ts``."""
        return self._ask("get_price", symbol, [ts])

    def get_signals(self, symbol: str, ts: datetime) -> DataFrame:
        """Return the latest option chain snapshot as of ``ts``, if at most five minutes old."""
        return self._ask("get_signals", symbol, [ts])

    def get_features(self, symbol: str, ts: datetime) -> DataFrame:
        """Return spot closes, volumes and returns for the 30 minutes up to ``ts``, newest first."""
        return self._ask("get_features", symbol, [ts]).orderBy("recency")

    def get_features_batch(
        self, symbol: str, timestamps: Iterable[datetime]
    ) -> DataFrame:
        """Return spot, near futures and VIX per timestamp, in time order; null where missing."""
        return self._ask("get_features_batch", symbol, list(timestamps))

    def get_range(self, symbol: str, start_date: date, end_date: date) -> DataFrame:
        """Return the symbol's option quotes from ``start_date`` to ``end_date``, inclusive."""
        start_ts, end_ts = (
            datetime.combine(day, time()) for day in (start_date, end_date)
        )
        return self._ask("get_range", symbol, [start_ts], end_ts)

    def get_cross_section(self, ts: datetime) -> DataFrame:
        """Return every symbol's option chain and spot close at exactly ``ts``."""
        ts_literal = lit(ts.isoformat()).cast("timestamp_ntz")
        predicate = (col("trade_date") == ts.date()) & (col("ts") == ts_literal)
        spot, options = (
            self._views[name].where(predicate) for name in ("spot", "options")
        )
        return access.join_chains_with_spot(spot, options)

    def _ask(
        self,
        api_name: str,
        symbol: str,
        timestamps: list[datetime],
        end_ts: datetime | None = None,
    ) -> DataFrame:
        """Build a request DataFrame from Python values and run the lookup."""
        base_request = {"batch_id": 0, "symbol": symbol, "end_ts": end_ts}
        rows = [
            {**base_request, "request_id": i, "req_ts": ts}
            for i, ts in enumerate(timestamps)
        ]
        schema = from_arrow_schema(_REQUEST_SCHEMA, prefer_timestamp_ntz=True)
        requests = self._spark.createDataFrame(
            pa.Table.from_pylist(rows, _REQUEST_SCHEMA), schema
        )
        date_filter = lit(False)
        if timestamps:
            lookback_start = min(timestamps) - timedelta(
                minutes=access.LOOKBACK_MINUTES
            )
            date_filter = col("trade_date").between(
                lookback_start.date(), (end_ts or max(timestamps)).date()
            )
        return self._answer(api_name, requests, date_filter, symbol).drop(
            "request_id", "batch_id"
        )

    def _answer(
        self,
        api_name: str,
        requests: DataFrame,
        date_filter: Column,
        symbol: str | None = None,
    ) -> DataFrame:
        predicate = (
            date_filter if symbol is None else date_filter & (col("symbol") == symbol)
        )
        spot, futures, options = (
            self._views[name].where(predicate)
            for name in ("spot", "futures", "options")
        )
        if symbol is None and api_name in ("get_price", "get_features_batch"):
            request_keys = requests.selectExpr("symbol", "req_ts AS ts")
            spot, futures = (
                prefilter_by_keys(bars, request_keys, SYMBOL_TS_KEYS)
                for bars in (spot, futures)
            )
        match api_name:
            case "get_price":
                legs = [select_futures_leg(futures, leg) for leg in LEGS]
                return access.get_price(requests, spot, *legs)
            case "get_signals":
                return access.get_signals(requests, options, staged=symbol is None)
            case "get_features":
                return access.get_features(requests, spot)
            case "get_features_batch":
                near_leg = select_futures_leg(futures, "near")
                vix = self._views["vix"].where(date_filter)
                return access.get_features_batch(requests, spot, near_leg, vix)
            case "get_range":
                return access.get_range(requests, options, self._days)
        raise ValueError(f"Unknown kind of request: {api_name}")
