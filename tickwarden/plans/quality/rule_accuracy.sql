WITH verdicts AS (
    SELECT spot_seq AS seq, last(is_bad ORDER BY reviewed_at, review_id) AS is_bad
    FROM tick_reviews
    WHERE is_bad IS NOT NULL
    GROUP BY ALL
), trials AS (
    SELECT is_bad, anomaly_code, unnest([1, 2, 4, 8, 16, 256, 2048, 16384]) AS anomaly_bit
    FROM {{validate_triangulation}} bars JOIN verdicts USING (seq)
    WHERE source_table = 'spot'
)
SELECT anomaly_bit,
    count(*) FILTER (is_bad AND anomaly_code & anomaly_bit != 0) AS n_caught,
    count(*) FILTER (NOT is_bad AND anomaly_code & anomaly_bit != 0) AS n_false_alarms,
    count(*) FILTER (is_bad AND anomaly_code & anomaly_bit = 0) AS n_missed,
    n_caught / nullif(n_caught + n_false_alarms, 0) AS "precision",
    n_caught / nullif(n_caught + n_missed, 0) AS recall
FROM trials
GROUP BY anomaly_bit
