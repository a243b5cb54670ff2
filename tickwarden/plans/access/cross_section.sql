SELECT symbol, ts, s.close_px AS spot_close, expiry, strike, side, o.close_px AS option_close, oi, iv
FROM {{last_sent_spot}} s FULL JOIN option_quotes o USING (symbol, ts)
WHERE ts::TIME = TIME '10:15:00'
