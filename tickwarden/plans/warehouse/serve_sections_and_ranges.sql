WITH asked AS (
    SELECT req_ts AS ts, min(request_id) AS request_id
    FROM access_requests
    WHERE api_name = 'get_signals'
    GROUP BY ALL
), closes AS (
    SELECT symbol, ts, close_px AS spot_close, anomaly_code AS spot_code
    FROM {{load_spot}}
    QUALIFY seq = max(seq) OVER (PARTITION BY symbol, ts)
), answers AS (
    SELECT 'section' AS read_kind, request_id, symbol, ts AS req_ts, spot_close, spot_code,
        seq, expiry, close_px
    FROM (SELECT * FROM closes FULL JOIN option_quotes USING (symbol, ts)) JOIN asked USING (ts)
    UNION ALL
    SELECT 'range', request_id, found.symbol, req_ts, NULL, NULL, seq, expiry, close_px
    FROM {{get_range}} found JOIN access_requests USING (request_id)
)
SELECT read_kind, request_id, symbol, req_ts, spot_close, spot_code, count(seq) AS n_quotes,
    count(DISTINCT expiry) AS n_expiries, sum(close_px) AS close_sum
FROM answers
GROUP BY ALL
