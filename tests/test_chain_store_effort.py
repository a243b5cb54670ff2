"""Tests that a range query shuffles only the requested symbol's quotes, not its whole bucket."""

from tests.effort import effort_of
from tests.rows import at, make_dataframe, quote
from tickwarden.plans.maintenance.stores import NUM_SYMBOL_BUCKETS, store_bucketed
from tickwarden.plans.warehouse.sections import ChainStore
from tickwarden.storage.warehouse import Warehouse


def test_range_query_shuffles_only_requested_symbol(spark, tmp_path):
    timestamps = map(at, range(30))
    symbols = [f"S{i}" for i in range(20 * NUM_SYMBOL_BUCKETS)]
    quotes = [
        quote(ts, "CE", 50, symbol=symbol) for ts in timestamps for symbol in symbols
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse["spot"].overwrite(warehouse["spot"].empty())
    store_bucketed(warehouse, make_dataframe(spark, "option_quotes", quotes))
    params = {"symbol": "S7", "req_ts": at(0), "end_ts": at(0)}
    requests = make_dataframe(
        spark, "access_requests", [{"request_id": 1, "api_name": "get_range", **params}]
    )
    with effort_of(spark) as metrics:
        rows = ChainStore(spark, warehouse.root).ranges(requests).collect()
    assert [row.symbol for row in rows] == ["S7"] * 30
    assert metrics.shuffled_rows < 2 * len(rows)
