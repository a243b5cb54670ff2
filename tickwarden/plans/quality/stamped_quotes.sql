-- The storable option quotes with the bits that the warehouse sets.
SELECT *,
    IF(ts < lag(ts) OVER (PARTITION BY symbol, expiry, strike, side ORDER BY seq), 1, 0)
    + IF(low_px > high_px OR close_px > high_px OR close_px < low_px, 8, 0) AS anomaly_code
FROM option_quotes
WHERE ts IS NOT NULL AND strike >= 0 AND side IN ('CE', 'PE')
