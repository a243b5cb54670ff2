-- Every timed spot bar with its own fault bits and its prices before, between and after the repairs.
WITH stamped AS (
    SELECT *,
        [open_px, high_px, low_px, close_px] AS original,
        IF(ts < lag(ts) OVER history, 1, 0)
        + IF(count(*) OVER (PARTITION BY symbol, ts) > 1, 2, 0)
        + IF(epoch_us(ts) - epoch_us(lag(ts) OVER same_day) > 60000000, 4, 0)
        + IF(low_px > high_px OR open_px > high_px OR open_px < low_px
             OR close_px > high_px OR close_px < low_px, 8, 0) AS raw_code,
        close_px / lag(close_px) OVER history - 1 AS move_in,
        (lead(close_px) OVER history - close_px) / close_px AS move_out
    FROM spot_bars
    WHERE ts IS NOT NULL
    WINDOW history AS (PARTITION BY symbol ORDER BY seq),
        same_day AS (PARTITION BY symbol, ts::DATE ORDER BY seq)
)
SELECT * FROM {{repairs_of_stamped_bars}}
