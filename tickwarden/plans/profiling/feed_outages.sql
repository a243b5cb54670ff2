WITH present AS (
    SELECT DISTINCT feed, symbol, ts FROM {{feed_rows}} WHERE feed != 'options'
), holes AS (
    SELECT *,
        ts - to_minutes(row_number() OVER (PARTITION BY feed, symbol, trade_date ORDER BY ts)) AS run
    FROM {{session_minutes}} grid ANTI JOIN present USING (feed, symbol, ts)
    WHERE feed != 'options' AND ts < closes
)
SELECT h.feed, h.symbol, min(h.ts) AS first_ts, max(h.ts) AS last_ts, count(*) AS n_minutes,
    count(other.ts) AS n_other_present
FROM holes h LEFT JOIN present other ON other.symbol = h.symbol AND other.ts = h.ts
GROUP BY h.feed, h.symbol, trade_date, run
