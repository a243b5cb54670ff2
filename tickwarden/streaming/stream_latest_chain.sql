SELECT symbol, expiry, strike, side, seq, ts, open_px, high_px, low_px, close_px, volume, oi, iv
FROM option_quotes
WHERE ts IS NOT NULL AND strike IS NOT NULL AND side IN ('CE', 'PE')
QUALIFY row_number() OVER (PARTITION BY symbol, expiry, strike, side ORDER BY ts DESC, seq DESC) = 1
