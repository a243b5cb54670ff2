WITH timed AS (SELECT * FROM {{feed_rows}} WHERE ts IS NOT NULL), symbols AS (
    SELECT symbol, count(DISTINCT ts::DATE) AS all_days, unnest(['spot', 'futures', 'options']) AS feed
    FROM timed
    GROUP BY symbol
)
SELECT symbol, feed, count(ts) AS n_rows, count(DISTINCT ts::DATE) AS n_days,
    min(ts)::DATE AS first_date, max(ts)::DATE AS last_date, all_days - n_days AS n_days_lacking
FROM symbols LEFT JOIN timed USING (symbol, feed)
GROUP BY symbol, feed, all_days
