SELECT seq, symbol, ts, close_px,
    abs(close_px / nullif(lag(close_px, 1) OVER history, 0) - 1) AS ret_1b,
    abs(close_px / nullif(lag(close_px, 2) OVER history, 0) - 1) AS ret_2b,
    abs(close_px / nullif(lag(close_px, 3) OVER history, 0) - 1) AS ret_3b,
    abs(close_px / nullif(lag(close_px, 5) OVER history, 0) - 1) AS ret_5b
FROM spot_bars
WHERE ts IS NOT NULL
WINDOW history AS (PARTITION BY symbol ORDER BY ts, seq)
