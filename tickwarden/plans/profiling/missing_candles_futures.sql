SELECT symbol, ts FROM {{session_minutes}} WHERE feed = 'futures' AND ts::TIME < TIME '15:30'
EXCEPT
SELECT symbol, ts FROM futures_bars
