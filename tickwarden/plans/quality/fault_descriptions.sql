-- The wording of each bit that a stored row can have.
SELECT * FROM (VALUES
    (1, 'Backward time jump detected'),
    (2, 'Duplicate timestamp detected'),
    (4, 'Missing expected 1-minute candle (Row inserted to fill gap)'),
    (8, 'OHLC integrity violation (e.g., Low > High)'),
    (16, 'Price spike > 1% in a single candle (Imputed with 3-period MA)'),
    (32, 'Abnormal futures spread (>5% between near and mid month)'),
    (64, 'Stale price (No price change for 5+ mins with volume > 0)'),
    (256, 'Volatility Triangulation: Isolated Spot Anomaly'),
    (512, 'Volatility Triangulation: Isolated Futures Anomaly'),
    (2048, 'Delta Triangulation: Isolated Spot Spike Anomaly'),
    (16384, 'Isolated peak/dip price spike (Misplaced value deleted and forward filled)')
) faults (anomaly_bit, anomaly_type)
