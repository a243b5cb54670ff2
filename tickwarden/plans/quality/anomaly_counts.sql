SELECT source_table, symbol,
    count(*) AS n_rows,
    count(*) FILTER (anomaly_code > 0) AS n_flagged,
    sum(bit_count(anomaly_code))::BIGINT AS n_faults,
    count(*) FILTER (anomaly_code & (16 + 16384) != 0) AS n_repaired,
    bit_or(anomaly_code) AS all_bits
FROM {{market_codes}}
GROUP BY ALL
