SELECT symbol, ts FROM {{expected_timestamps}} EXCEPT SELECT symbol, ts FROM spot_bars
