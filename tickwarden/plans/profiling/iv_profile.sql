SELECT symbol, expiry, ts::DATE AS trade_date, count(*) AS n_rows, count(*) - count(iv) AS n_null,
    count(*) FILTER (iv = 0) AS n_zero, count(*) FILTER (iv > 1) AS n_high,
    count(*) FILTER (iv <= 0 OR iv > 1.5) AS n_extreme
FROM option_quotes
WHERE ts IS NOT NULL
GROUP BY ALL
