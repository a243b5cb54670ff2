"""Test that raw feed checks pair calls and puts only where needed to report a finding."""

from tests.effort import effort_of
from tests.quiet_market import N_QUOTES, make_clean_market_data
from tests.rows import at, quote, spot_bar, write_tables
from tickwarden.operators.parity import isolated_options
from tickwarden.sources.tables import read_markets


def test_call_put_pairing_shuffles_only_outlier_strikes(spark, tmp_path):
    tables = make_clean_market_data()
    tables["spot_bars"][0] = spot_bar(at(0), 19_990.5)
    tables["option_quotes"][0] = quote(at(0), "CE", 5_000)
    markets = read_markets(spark, write_tables(tmp_path, **tables))
    findings_df = isolated_options(markets)
    with effort_of(spark) as metrics:
        assert [(row.ts, row.close_ce) for row in findings_df.collect()] == [
            (at(0), 5_000)
        ]
    assert metrics.shuffled_rows < N_QUOTES / 4
