SELECT seq, symbol, ts,
    near_month_expiry, repaired[1] AS near_month_open, repaired[2] AS near_month_high,
    repaired[3] AS near_month_low, repaired[4] AS near_month_close, near_month_volume,
    mid_month_expiry, repaired[5] AS mid_month_open, repaired[6] AS mid_month_high,
    repaired[7] AS mid_month_low, repaired[8] AS mid_month_close, mid_month_volume,
    anomaly_code
FROM {{futures_repair_steps}}
