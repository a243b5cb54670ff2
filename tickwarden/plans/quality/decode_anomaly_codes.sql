WITH codes AS (
    SELECT source_table, anomaly_code, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols
    FROM {{market_codes}}
    GROUP BY ALL
)
SELECT source_table, anomaly_code,
    coalesce(list(anomaly_type ORDER BY anomaly_bit) FILTER (anomaly_bit > 0), []) AS descriptions,
    n_rows, n_symbols
FROM codes LEFT JOIN {{fault_descriptions}} faults ON anomaly_code & anomaly_bit != 0
GROUP BY source_table, anomaly_code, n_rows, n_symbols
