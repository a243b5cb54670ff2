SELECT seq, symbol, source_file, ts, strike, side,
    strike IS NULL OR strike <= 0 AS bad_strike,
    side IS NULL OR side NOT IN ('CE', 'PE') AS bad_side
FROM option_quotes
WHERE bad_strike OR bad_side
