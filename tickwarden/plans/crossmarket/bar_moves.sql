-- The changes of the including query's "spot" and "futures" bars, side by side.
SELECT spot_seq, futures_seq, symbol, ts, delta_s, delta_f
FROM (
    SELECT seq AS spot_seq, symbol, ts,
        close_px - lag(close_px) OVER (PARTITION BY symbol ORDER BY ts, seq) AS delta_s
    FROM spot
    WHERE ts IS NOT NULL
) s JOIN (
    SELECT seq AS futures_seq, symbol, ts,
        near_month_close - lag(near_month_close) OVER (PARTITION BY symbol ORDER BY ts, seq) AS delta_f
    FROM futures
    WHERE ts IS NOT NULL
) f USING (symbol, ts)
