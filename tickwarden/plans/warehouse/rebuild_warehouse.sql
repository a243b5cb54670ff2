SELECT table_name, trade_date, count(*) AS n_rows, sum(anomaly_code)::BIGINT AS code_sum
FROM {{stored_rows}}
GROUP BY ALL
