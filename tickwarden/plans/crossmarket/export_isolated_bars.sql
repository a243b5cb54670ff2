SELECT market, symbol, ts, spot_close, near_close, vix_close, e_sf
FROM {{raw_combinations}}
WHERE market IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY market, symbol, ts ORDER BY spot_seq, futures_seq, vix_seq) = 1
