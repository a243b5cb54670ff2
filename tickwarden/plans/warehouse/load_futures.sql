WITH wide AS (
    SELECT bars.*, anomaly_code + coalesce(anomaly_bit, 0) AS final_code
    FROM {{validate_futures}} bars
    LEFT JOIN (SELECT * FROM {{triangulate_parity}} WHERE anomaly_bit = 512) USING (symbol, ts)
)
SELECT seq, contract_type, symbol, ts, expiry, open_px::FLOAT AS open_px, high_px::FLOAT AS high_px,
    low_px::FLOAT AS low_px, close_px::FLOAT AS close_px, volume, final_code AS anomaly_code,
    ts::DATE AS trade_date
FROM {{futures_legs}}
