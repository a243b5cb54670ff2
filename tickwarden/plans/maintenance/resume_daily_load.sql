WITH wide AS (
    SELECT *, ts::DATE AS trade_date,
        IF(dense_rank() OVER (ORDER BY ts::DATE) <= count(DISTINCT ts::DATE) OVER () // 2, 1, 2)
            AS loaded_in_run
    FROM futures_bars
    WHERE ts IS NOT NULL
)
SELECT contract_type, trade_date, symbol, count(*) AS n_rows, sum(volume)::BIGINT AS total_volume,
    max(close_px) AS max_close, loaded_in_run
FROM {{futures_legs}}
GROUP BY ALL
