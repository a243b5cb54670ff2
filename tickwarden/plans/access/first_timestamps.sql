SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY ts)::INTEGER AS ts_rank, ts,
    ts_rank <= 100 AS for_single_calls
FROM (SELECT DISTINCT symbol, ts FROM spot_bars WHERE ts IS NOT NULL)
QUALIFY ts_rank <= 1000
