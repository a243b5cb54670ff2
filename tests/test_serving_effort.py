"""Test that lookups shuffle only the requested quotes, not the whole store."""

from tests.effort import effort_of
from tests.quiet_market import N_QUOTES, N_STRIKES, make_clean_market_data
from tests.rows import at, make_dataframe
from tickwarden.operators import access


def test_chain_lookup_shuffles_only_requested_snapshot(spark):
    quotes_df = make_dataframe(
        spark, "option_quotes", make_clean_market_data()["option_quotes"]
    )
    request = {
        "request_id": 1,
        "api_name": "get_signals",
        "symbol": "ABC",
        "req_ts": at(7.5),
    }
    with effort_of(spark) as metrics:
        chain = access.get_signals(
            make_dataframe(spark, "access_requests", [request]), quotes_df
        ).collect()
    assert [row.ts for row in chain] == [at(7)] * N_STRIKES * 2
    assert metrics.shuffled_rows < N_QUOTES / 4
