SELECT seq, symbol, expiry, ts, strike, side, open_px, high_px, low_px, close_px, volume, oi, iv,
    anomaly_code
    + IF(strike = 0 OR count(*) OVER (PARTITION BY symbol, expiry, ts, strike) != 2, 128, 0)
        AS anomaly_code
FROM {{stamped_quotes}}
