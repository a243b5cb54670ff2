-- Every timed futures bar with its own fault bits and its prices around the repairs.
WITH marked AS (
    SELECT *,
        epoch_us(ts) - epoch_us(lag(ts) OVER same_day) AS gap,
        IF(near_month_close = lag(near_month_close) OVER same_day AND near_month_volume > 0, 1, 0)
            AS stale
    FROM futures_bars
    WHERE ts IS NOT NULL
    WINDOW same_day AS (PARTITION BY symbol, ts::DATE ORDER BY seq)
), stamped AS (
    SELECT *,
        [near_month_open, near_month_high, near_month_low, near_month_close,
         mid_month_open, mid_month_high, mid_month_low, mid_month_close] AS original,
        IF(ts < lag(ts) OVER history, 1, 0)
        + IF(count(*) OVER (PARTITION BY symbol, ts) > 1, 2, 0)
        + IF(gap > 60000000, 4, 0)
        + IF(near_month_low > near_month_high OR near_month_close > near_month_high
             OR near_month_close < near_month_low OR mid_month_low > mid_month_high
             OR mid_month_close > mid_month_high OR mid_month_close < mid_month_low, 8, 0)
        + IF(abs(near_month_close - mid_month_close) / nullif(near_month_close, 0) > 0.05, 32, 0)
        + IF(sum(stale) OVER (PARTITION BY symbol, ts::DATE ORDER BY seq ROWS 4 PRECEDING) = 5, 64, 0)
            AS raw_code,
        near_month_close / lag(near_month_close) OVER history - 1 AS move_in,
        (lead(near_month_close) OVER history - near_month_close) / near_month_close AS move_out
    FROM marked
    WINDOW history AS (PARTITION BY symbol ORDER BY seq)
)
SELECT * FROM {{repairs_of_stamped_bars}}
