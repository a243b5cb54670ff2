SELECT *
FROM (
    SELECT symbol,
        make_timestamp((epoch_us(ts) + 299999999) // 300000000 * 300000000) AS bar_end,
        first(open_px ORDER BY ts, seq) FILTER (open_px IS NOT NULL) AS open_px,
        max(high_px) AS high_px,
        min(low_px) AS low_px,
        last(close_px ORDER BY ts, seq) FILTER (close_px IS NOT NULL) AS close_px,
        count(*) AS n_rows
    FROM spot_bars
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
WHERE open_px + high_px + low_px + close_px IS NOT NULL
