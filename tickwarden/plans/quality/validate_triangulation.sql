WITH findings AS (
    SELECT IF(anomaly_bit = 512, 'futures', 'spot') AS source_table, symbol, ts,
        sum(anomaly_bit) AS bits
    FROM (SELECT * FROM {{triangulate_parity}} UNION ALL SELECT * FROM {{triangulate_delta}})
    GROUP BY ALL
), bars AS (
    SELECT 'spot' AS source_table, seq, symbol, ts, close_px, anomaly_code FROM {{validate_spot}}
    UNION ALL
    SELECT 'futures', seq, symbol, ts, near_month_close, anomaly_code FROM {{validate_futures}}
)
SELECT source_table, seq, symbol, ts, close_px,
    (anomaly_code + coalesce(bits, 0))::INTEGER AS anomaly_code
FROM bars LEFT JOIN findings USING (source_table, symbol, ts)
