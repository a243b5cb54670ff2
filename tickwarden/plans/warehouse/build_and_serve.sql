WITH stored_spot AS {{load_spot}}, stored_options AS {{load_options}}, as_of AS (
    SELECT request_id, symbol, max(ts) AS ts
    FROM access_requests JOIN (SELECT DISTINCT symbol, ts FROM stored_options) USING (symbol)
    WHERE api_name = 'get_signals' AND ts BETWEEN req_ts - INTERVAL 5 MINUTE AND req_ts
    GROUP BY ALL
), answers AS (
    SELECT request_id, close_px, anomaly_code
    FROM access_requests r
    JOIN stored_spot s ON s.symbol = r.symbol AND s.ts = req_ts
    LEFT JOIN futures_bars f ON f.symbol = r.symbol AND f.ts = req_ts
    WHERE api_name = 'get_price'
    UNION ALL
    SELECT request_id, close_px, anomaly_code FROM as_of JOIN stored_options USING (symbol, ts)
    UNION ALL
    SELECT request_id, close_px, anomaly_code
    FROM access_requests JOIN stored_spot USING (symbol)
    WHERE api_name = 'get_features' AND ts > req_ts - INTERVAL 30 MINUTE AND ts <= req_ts
    UNION ALL
    SELECT request_id, close_px, anomaly_code
    FROM access_requests r
    LEFT JOIN stored_spot s ON s.symbol = r.symbol AND s.ts = req_ts
    LEFT JOIN futures_bars f ON f.symbol = r.symbol AND f.ts = req_ts
    LEFT JOIN vol_index v ON v.ts = req_ts
    WHERE api_name = 'get_features_batch'
)
SELECT r.request_id, api_name, count(a.request_id) AS n_rows, sum(close_px::DOUBLE) AS close_sum,
    count(*) FILTER (anomaly_code > 0) AS n_flagged
FROM access_requests r LEFT JOIN answers a ON a.request_id = r.request_id
WHERE api_name IN ('get_price', 'get_signals', 'get_features', 'get_features_batch')
GROUP BY ALL
