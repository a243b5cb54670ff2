SELECT feed, symbol, source_file, count(*) AS n_rows, count(*) - count(ts) AS n_null_ts,
    count(*) FILTER (ts < previous_ts) AS n_backward,
    IF(feed = 'options', 0, count(ts) - count(DISTINCT ts)) AS n_duplicates,
    n_backward = 0 AS is_sorted,
    IF(is_sorted AND n_duplicates = 0, 'OK', 'ISSUE') AS status
FROM (
    SELECT *, lag(ts IGNORE NULLS) OVER (PARTITION BY feed, symbol, source_file ORDER BY seq)
        AS previous_ts
    FROM {{feed_rows}}
)
GROUP BY feed, symbol, source_file
