SELECT request_id, seq, symbol, ts, close_px, volume,
    (close_px / nullif(lag(close_px) OVER (PARTITION BY request_id ORDER BY ts, seq), 0) - 1)::FLOAT
        AS ret,
    row_number() OVER (PARTITION BY request_id ORDER BY ts DESC, seq DESC)::INTEGER AS recency
FROM access_requests JOIN spot_bars USING (symbol)
WHERE api_name = 'get_features' AND ts > req_ts - INTERVAL 30 MINUTE AND ts <= req_ts
