SELECT request_id, s.symbol, s.ts, open_px AS spot_open, high_px AS spot_high, low_px AS spot_low,
    close_px AS spot_close, volume AS spot_volume,
    near_month_open AS fut_near_open, near_month_close AS fut_near_close,
    mid_month_open AS fut_mid_open, mid_month_close AS fut_mid_close
FROM access_requests r
JOIN spot_bars s ON s.symbol = r.symbol AND s.ts = req_ts
LEFT JOIN futures_bars f ON f.symbol = r.symbol AND f.ts = req_ts
WHERE api_name = 'get_price'
