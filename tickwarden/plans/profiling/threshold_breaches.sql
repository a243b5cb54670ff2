SELECT symbol, lookback, threshold_bp, count(ret) AS n_returns,
    count(*) FILTER (ret >= threshold_bp / 10000) AS n_hits
FROM (
    SELECT *, unnest([100, 50]) AS threshold_bp
    FROM (
        SELECT symbol, unnest([1, 2, 3, 5]) AS lookback, unnest([ret_1b, ret_2b, ret_3b, ret_5b]) AS ret
        FROM {{return_matrix}}
    )
)
GROUP BY ALL
