SELECT request_id, batch_id, r.symbol, req_ts, close_px AS spot_close, volume AS spot_volume,
    near_month_close AS near_fut_close, vix_close
FROM access_requests r
LEFT JOIN spot_bars s ON s.symbol = r.symbol AND s.ts = req_ts
LEFT JOIN futures_bars f ON f.symbol = r.symbol AND f.ts = req_ts
LEFT JOIN vol_index v ON v.ts = req_ts
WHERE api_name = 'get_features_batch'
ORDER BY batch_id, req_ts
