SELECT seq, symbol, ts,
    repaired[1] AS open_px, repaired[2] AS high_px, repaired[3] AS low_px, repaired[4] AS close_px,
    volume, anomaly_code
FROM {{spot_repair_steps}}
