SELECT source_table, seq, symbol, ts, anomaly_code FROM {{validate_triangulation}}
UNION ALL
SELECT 'options', seq, symbol, ts, anomaly_code FROM {{stamped_quotes}}
