WITH quotes AS {{last_sent_quotes}}, synthetics AS (
    SELECT symbol, expiry, strike, ts, c.close_px - p.close_px AS synthetic
    FROM quotes c JOIN quotes p USING (symbol, expiry, strike, ts)
    WHERE c.side = 'CE' AND p.side = 'PE'
), chain AS (
    SELECT symbol, now.ts, horizon_min, start_ts,
        (quantile_disc(now.synthetic - past.synthetic, 0.5)
         - quantile_disc(past.synthetic - now.synthetic, 0.5)) / 2 AS o
    FROM (
        SELECT *, ts - to_minutes(horizon_min) AS start_ts
        FROM (SELECT *, unnest([5, 15]) AS horizon_min FROM synthetics)
    ) now
    JOIN (SELECT *, ts AS start_ts FROM synthetics) past USING (symbol, expiry, strike, start_ts)
    GROUP BY ALL
), closes AS (
    SELECT symbol, ts, close_px, near_month_close
    FROM {{last_sent_spot}} spot JOIN {{last_sent_futures}} futures USING (symbol, ts)
), moves AS (
    SELECT chain.*, now.close_px - past.close_px AS s, now.near_month_close - past.near_month_close AS f
    FROM chain
    JOIN closes now USING (symbol, ts)
    JOIN closes past ON past.symbol = chain.symbol AND past.ts = start_ts
)
SELECT symbol, ts, horizon_min, round(s, 4) AS delta_s, round(f, 4) AS delta_f, round(o, 4) AS delta_o,
    CASE [abs(s - f) <= 15, abs(s - o) <= 15, abs(f - o) <= 15]
        WHEN [true, true, true] THEN 'real'
        WHEN [false, false, true] THEN 'spot'
        WHEN [false, true, false] THEN 'futures'
        WHEN [true, false, false] THEN 'options'
        ELSE 'uncertain'
    END AS verdict
FROM moves
WHERE s + f + o IS NOT NULL AND greatest(abs(s), abs(f), abs(o)) > 50
