WITH bars AS (SELECT *, ts::DATE AS trade_date FROM futures_bars WHERE ts IS NOT NULL), usual AS (
    SELECT symbol, trade_date, near_month_expiry AS usual_near_expiry
    FROM bars
    WHERE near_month_expiry IS NOT NULL
    GROUP BY symbol, trade_date, near_month_expiry
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY count(*) DESC, near_month_expiry
    ) = 1
)
SELECT seq, symbol, ts, near_month_expiry, mid_month_expiry, usual_near_expiry,
    IF(near_month_expiry IS NULL OR mid_month_expiry IS NULL, ['missing'], [])
    || IF(near_month_expiry < trade_date, ['expired'], [])
    || IF(mid_month_expiry <= near_month_expiry, ['out_of_order'], [])
    || IF(near_month_expiry != usual_near_expiry, ['unusual'], []) AS broken_rules
FROM bars LEFT JOIN usual USING (symbol, trade_date)
WHERE len(broken_rules) > 0
