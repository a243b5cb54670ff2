"""Synthetic, mutually consistent market feeds for one symbol, with far more quotes than bars."""

from tests.rows import Record, at, futures_bar, quote, spot_bar

N_MINUTES, N_STRIKES = 40, 100
N_QUOTES = N_MINUTES * N_STRIKES * 2


def make_clean_market_data() -> dict[str, list[Record]]:
    """Return clean market records keyed by raw table name."""
    timestamps = [at(minute) for minute in range(N_MINUTES)]
    return {
        "spot_bars": [spot_bar(ts, 20_000) for ts in timestamps],
        "futures_bars": [futures_bar(ts, 20_000) for ts in timestamps],
        "option_quotes": [
            quote(ts, side, close, strike=20_000 + strike_offset)
            for ts in timestamps
            for strike_offset in range(N_STRIKES)
            for side, close in (("CE", 50), ("PE", 50 + strike_offset))
        ],
        "vol_index": [{"ts": ts, "vix_close": 15.0} for ts in timestamps],
    }
