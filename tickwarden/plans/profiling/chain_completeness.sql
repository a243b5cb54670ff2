SELECT symbol, expiry, ts, strike, count(*) AS n_rows,
    count(*) FILTER (side = 'CE') AS n_calls, count(*) FILTER (side = 'PE') AS n_puts
FROM option_quotes
WHERE ts IS NOT NULL AND strike IS NOT NULL
GROUP BY ALL
HAVING n_rows != 2
