SELECT symbol, count(in_spot) AS n_spot, count(in_futures) AS n_futures,
    count(in_spot + in_futures) AS n_common,
    count(*) FILTER (in_futures IS NULL) AS n_spot_only,
    count(*) FILTER (in_spot IS NULL) AS n_futures_only,
    abs(count(in_spot) - count(in_futures)) AS count_gap
FROM (SELECT DISTINCT symbol, ts, 1 AS in_spot FROM spot_bars) s
FULL JOIN (SELECT DISTINCT symbol, ts, 1 AS in_futures FROM futures_bars) f USING (symbol, ts)
WHERE ts IS NOT NULL
GROUP BY symbol
