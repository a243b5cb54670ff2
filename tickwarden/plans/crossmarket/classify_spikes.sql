SELECT spot_seq, futures_seq, symbol, ts,
    round(b.delta_s, 4) AS delta_s, round(b.delta_f, 4) AS delta_f, round(c.delta_o, 4) AS delta_o,
    CASE
        WHEN abs(b.delta_s - b.delta_f) <= 15 AND abs(b.delta_s - c.delta_o) <= 15 THEN 'real'
        WHEN abs(b.delta_f - c.delta_o) <= 15 AND abs(b.delta_s - b.delta_f) > 15
            AND abs(b.delta_s - c.delta_o) > 15 THEN 'bad_spot'
        ELSE 'uncertain'
    END AS verdict
FROM {{spot_futures_delta}} b JOIN {{chain_moves}} c USING (symbol, ts)
WHERE abs(b.delta_s) > 50
