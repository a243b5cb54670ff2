SELECT call_seq, put_seq, spot_seq, futures_seq, vix_seq, symbol, ts, expiry, strike, t_years,
    e_sf, e_fo, e_so, limit_sf, limit_opt
FROM {{raw_combinations}}
