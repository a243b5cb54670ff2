SELECT symbol, expiry, ts, (minute(ts) % 5)::INTEGER AS minutes_off, count(*) AS n_rows
FROM option_quotes
WHERE minutes_off != 0
GROUP BY ALL
