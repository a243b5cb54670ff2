SELECT request_id, api_name,
    CASE
        WHEN symbol IS NULL OR req_ts IS NULL THEN 'invalid'
        WHEN EXISTS (FROM spot_bars s WHERE s.symbol = r.symbol AND s.ts = req_ts) THEN 'served'
        WHEN symbol NOT IN (SELECT symbol FROM spot_bars) THEN 'unknown_symbol'
        WHEN cal_date IS NULL THEN 'outside_calendar'
        WHEN NOT is_trading_day OR session_start IS NULL OR session_end IS NULL THEN 'market_closed'
        WHEN req_ts::TIME < session_start::TIME THEN 'pre_open'
        WHEN req_ts::TIME >= session_end::TIME THEN 'after_close'
        WHEN req_ts != date_trunc('minute', req_ts) THEN 'off_minute'
        ELSE 'missing_bar'
    END AS outcome
FROM access_requests r LEFT JOIN trading_calendar ON cal_date = req_ts::DATE
WHERE api_name IN ('get_price', 'get_features_batch')
