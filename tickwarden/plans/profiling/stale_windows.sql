WITH marked AS (
    SELECT *, IF(near_month_close = lag(near_month_close) OVER same_day AND near_month_volume > 0, 1, 0)
        AS stale
    FROM futures_bars
    WHERE ts IS NOT NULL
    WINDOW same_day AS (PARTITION BY symbol, ts::DATE ORDER BY ts, seq)
), runs AS (
    SELECT *, sum(1 - stale) OVER (PARTITION BY symbol ORDER BY ts, seq) AS run FROM marked
)
SELECT seq, symbol, ts, near_month_close,
    sum(stale) OVER (PARTITION BY symbol, run ORDER BY ts, seq)::BIGINT AS run_length
FROM runs
QUALIFY run_length >= 5
