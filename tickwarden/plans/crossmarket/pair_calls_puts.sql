SELECT c.seq AS call_seq, p.seq AS put_seq, symbol, expiry, ts, strike,
    c.close_px AS close_ce, p.close_px AS close_pe, c.close_px - p.close_px AS synthetic
FROM option_quotes c JOIN option_quotes p USING (symbol, expiry, ts, strike)
WHERE c.side = 'CE' AND p.side = 'PE'
