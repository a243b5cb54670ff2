SELECT source_table, seq, anomaly_bit, symbol, ts, anomaly_type, anomaly_code
FROM {{market_codes}} codes JOIN {{fault_descriptions}} faults ON anomaly_code & anomaly_bit != 0
