WITH marked AS (
    SELECT *, IF(near_month_close = lag(near_month_close) OVER same_day AND near_month_volume > 0, 1, 0)
        AS stale
    FROM futures_bars
    WHERE ts IS NOT NULL
    WINDOW same_day AS (PARTITION BY symbol, ts::DATE ORDER BY seq)
), runs AS (
    SELECT *, sum(1 - stale) OVER (PARTITION BY symbol, ts::DATE ORDER BY seq) AS run FROM marked
)
SELECT seq, symbol, ts, first_value(ts) OVER same_run AS since_ts, near_month_close
FROM runs
WHERE stale = 1
WINDOW same_run AS (PARTITION BY symbol, ts::DATE, run ORDER BY seq)
QUALIFY row_number() OVER same_run = 5
