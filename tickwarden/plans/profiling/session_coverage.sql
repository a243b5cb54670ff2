SELECT e.symbol, trade_date, len(generate_series(opens, closes, INTERVAL 1 MINUTE)) AS n_expected,
    count(DISTINCT ts) FILTER (ts BETWEEN opens AND closes AND ts = date_trunc('minute', ts))
        AS n_present,
    count(DISTINCT ts) - n_present AS n_off_grid,
    n_present / nullif(n_expected, 0) AS coverage
FROM {{expected_sessions}} e
LEFT JOIN spot_bars s ON s.symbol = e.symbol AND ts::DATE = trade_date
WHERE feed = 'spot'
GROUP BY e.symbol, trade_date, opens, closes
