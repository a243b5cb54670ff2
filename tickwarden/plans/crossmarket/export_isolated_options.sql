SELECT call_seq, put_seq, spot_seq, futures_seq, vix_seq, symbol, ts, expiry, strike,
    close_ce, close_pe, vix_close, e_fo
FROM {{raw_combinations}}
WHERE abs(e_sf) <= 0.1 * limit_sf AND 0.2 * abs(e_so) > limit_opt AND 0.14 * abs(e_fo) > limit_opt
