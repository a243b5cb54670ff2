SELECT request_id, seq, symbol, ts, expiry, strike, side,
    open_px, high_px, low_px, close_px, volume, oi, iv
FROM access_requests JOIN option_quotes USING (symbol)
WHERE api_name = 'get_range' AND ts::DATE BETWEEN req_ts::DATE AND end_ts::DATE
