SELECT feed, seq, symbol, ts, max(ts) OVER (PARTITION BY feed, symbol ORDER BY seq) AS newest_ts,
    (epoch_us(newest_ts) - epoch_us(ts)) / 1e6 AS seconds_late
FROM {{feed_rows}}
WHERE feed != 'options'
QUALIFY ts < newest_ts
