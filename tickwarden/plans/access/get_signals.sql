WITH as_of AS (
    SELECT request_id, symbol, req_ts, max(ts) AS ts
    FROM access_requests JOIN (SELECT DISTINCT symbol, ts FROM option_quotes) USING (symbol)
    WHERE api_name = 'get_signals' AND ts BETWEEN req_ts - INTERVAL 5 MINUTE AND req_ts
    GROUP BY ALL
)
SELECT request_id, seq, symbol, req_ts, ts, expiry, strike, side,
    open_px, high_px, low_px, close_px, volume, oi, iv
FROM as_of JOIN option_quotes USING (symbol, ts)
