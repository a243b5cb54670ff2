SELECT seq, symbol, ts, strike, side, open_px::FLOAT AS open_px, high_px::FLOAT AS high_px,
    low_px::FLOAT AS low_px, close_px::FLOAT AS close_px, volume, oi, iv::FLOAT AS iv, expiry,
    anomaly_code,
    dense_rank() OVER (PARTITION BY symbol ORDER BY ts::DATE, expiry, ts) - 1 AS snapshot_id,
    ts::DATE AS trade_date, expiry::VARCHAR AS expiry_str
FROM {{stamped_quotes}}
