WITH grid AS (
    SELECT symbol, trade_date, ts FROM {{session_minutes}} WHERE feed = 'spot' AND ts < closes
), usable AS (
    SELECT *
    FROM grid JOIN spot_bars USING (symbol, ts)
    WHERE close_px IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY symbol, ts)
)
SELECT g.symbol, g.ts,
    IF(g.ts = u.ts, open_px, close_px) AS open_px, IF(g.ts = u.ts, high_px, close_px) AS high_px,
    IF(g.ts = u.ts, low_px, close_px) AS low_px, close_px,
    IF(g.ts = u.ts, volume, 0) AS volume, g.ts != u.ts AS inserted
FROM grid g ASOF JOIN usable u ON g.symbol = u.symbol AND g.trade_date = u.trade_date AND g.ts >= u.ts
