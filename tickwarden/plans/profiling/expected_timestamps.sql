SELECT symbol, trade_date, ts FROM {{session_minutes}} WHERE feed = 'spot'
