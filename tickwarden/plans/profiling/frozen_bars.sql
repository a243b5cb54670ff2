SELECT feed, symbol, count(*) AS n_rows,
    count(*) FILTER (open_px = high_px AND low_px = close_px) AS n_frozen,
    count(*) FILTER (open_px = high_px AND high_px = low_px AND low_px = close_px) AS n_flat,
    n_frozen / n_rows AS frozen_share
FROM (
    SELECT 'spot' AS feed, symbol, open_px, high_px, low_px, close_px FROM spot_bars
    UNION ALL
    SELECT 'futures', symbol, near_month_open, near_month_high, near_month_low, near_month_close
    FROM futures_bars
)
GROUP BY feed, symbol
