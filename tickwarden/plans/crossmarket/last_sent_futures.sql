SELECT * FROM futures_bars WHERE ts IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY symbol, ts)
