WITH slots AS (
    SELECT symbol, unnest(range(opens, closes, INTERVAL 5 MINUTE)) AS slot_ts
    FROM {{expected_sessions}}
    WHERE feed = 'options'
), times AS (
    SELECT DISTINCT symbol, ts FROM option_quotes
)
SELECT symbol, slot_ts, max(ts) FILTER (ts < slot_ts AND ts::DATE = slot_ts::DATE) AS previous_ts
FROM slots JOIN times USING (symbol)
GROUP BY ALL
HAVING count(*) FILTER (ts >= slot_ts AND ts < slot_ts + INTERVAL 5 MINUTE) = 0
