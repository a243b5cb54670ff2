SELECT api_name, count(*) AS n_calls, sum(n_timestamps)::BIGINT AS total_timestamps,
    quantile_cont(latency_ms / n_timestamps, 0.5) AS median_ms,
    quantile_cont(latency_ms / n_timestamps, 0.99) AS p99_ms,
    sum(latency_ms) AS total_ms
FROM (SELECT DISTINCT * FROM call_log)
WHERE latency_ms IS NOT NULL AND n_timestamps > 0
GROUP BY ALL
