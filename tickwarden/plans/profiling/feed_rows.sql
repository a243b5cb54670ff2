SELECT 'spot' AS feed, seq, symbol, source_file, ts, close_px FROM spot_bars
UNION ALL
SELECT 'futures', seq, symbol, source_file, ts, near_month_close FROM futures_bars
UNION ALL
SELECT 'options', seq, symbol, source_file, ts, close_px FROM option_quotes
