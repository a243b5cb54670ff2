SELECT seq, symbol, ts, lag(close_px) OVER (PARTITION BY symbol ORDER BY ts, seq) AS prev_close,
    close_px, close_px / nullif(prev_close, 0) - 1 AS ret, abs(ret) > 0.01 AS over_1pct
FROM spot_bars
WHERE ts IS NOT NULL
QUALIFY abs(ret) > 0.005
