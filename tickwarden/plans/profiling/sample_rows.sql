WITH timed AS (SELECT * FROM {{feed_rows}} WHERE ts IS NOT NULL)
SELECT feed, symbol, edge, edge_rank::INTEGER AS edge_rank, seq, ts, close_px
FROM (
    SELECT *, 'head' AS edge, row_number() OVER (PARTITION BY feed, symbol ORDER BY ts, seq) AS edge_rank
    FROM timed
    UNION ALL
    SELECT *, 'tail', row_number() OVER (PARTITION BY feed, symbol ORDER BY ts DESC, seq DESC)
    FROM timed
)
WHERE edge_rank <= 5
