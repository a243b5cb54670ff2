SELECT symbol, trade_date,
    row_number() OVER (PARTITION BY symbol, trade_date ORDER BY abs(ret) DESC, bar_end)::INTEGER
        AS bar_rank,
    bar_end, open_px, high_px, low_px, close_px, ret
FROM (
    SELECT *, bar_end::DATE AS trade_date,
        close_px / nullif(lag(close_px) OVER (PARTITION BY symbol, trade_date ORDER BY bar_end), 0) - 1
            AS ret
    FROM {{resample_5min}}
)
WHERE ret IS NOT NULL
QUALIFY bar_rank <= 5
