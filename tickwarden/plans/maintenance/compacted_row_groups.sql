-- The row groups of a compacted option store. Where its files end depends on their size.
SELECT trade_date, expiry, place // 2048 AS group_no, count(*) AS n_rows,
    arg_min(seq, place) AS first_seq, arg_max(seq, place) AS last_seq,
    min(symbol) AS min_symbol, max(symbol) AS max_symbol, min(ts) AS min_ts, max(ts) AS max_ts
FROM (
    SELECT *, ts::DATE AS trade_date,
        row_number() OVER (PARTITION BY ts::DATE, expiry ORDER BY symbol, side, ts, strike, seq) - 1
            AS place
    FROM option_quotes
    WHERE ts IS NOT NULL AND strike >= 0 AND side IN ('CE', 'PE')
)
GROUP BY ALL
