SELECT *
FROM (
    SELECT o.seq AS option_seq, s.seq AS spot_seq, symbol, ts, expiry, strike, side,
        o.close_px AS option_close, s.close_px AS spot_close,
        greatest(IF(side = 'CE', s.close_px - strike, strike - s.close_px), 0) AS intrinsic
    FROM option_quotes o JOIN spot_bars s USING (symbol, ts)
    WHERE side IN ('CE', 'PE') AND strike IS NOT NULL AND s.close_px IS NOT NULL
)
WHERE option_close < intrinsic * 0.98
