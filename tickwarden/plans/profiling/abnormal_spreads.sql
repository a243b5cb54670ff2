SELECT seq, symbol, ts, near_month_close, mid_month_close,
    abs(near_month_close - mid_month_close) AS spread, spread / near_month_close AS spread_pct
FROM futures_bars
WHERE near_month_close > 0 AND spread_pct > 0.05
