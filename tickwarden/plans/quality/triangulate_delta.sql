WITH spot AS {{validate_spot}}, futures AS {{validate_futures}}
SELECT DISTINCT symbol, ts, 2048 AS anomaly_bit
FROM {{bar_moves}} bars JOIN {{chain_moves}} chain USING (symbol, ts)
WHERE abs(delta_s) > 50 AND abs(delta_f - delta_o) <= 15
    AND abs(delta_s - delta_f) > 15 AND abs(delta_s - delta_o) > 15
