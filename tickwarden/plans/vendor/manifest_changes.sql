WITH deliveries AS (
    SELECT file_path, delivered_at, count(*) AS n_lines, list(line_text ORDER BY line_no) AS texts,
        lag(delivered_at) OVER (PARTITION BY file_path ORDER BY delivered_at) AS previous_at
    FROM vendor_lines
    GROUP BY file_path, delivered_at
), bags AS (
    SELECT file_path, delivered_at, line_text, count(*) AS n FROM vendor_lines GROUP BY ALL
), shared AS (
    SELECT file_path, delivered_at, sum(least(now.n, past.n))::BIGINT AS n_shared
    FROM deliveries
    JOIN bags now USING (file_path, delivered_at)
    JOIN bags past (file_path, previous_at, line_text, n) USING (file_path, previous_at, line_text)
    GROUP BY ALL
)
SELECT now.file_path, now.delivered_at,
    CASE WHEN past.texts IS NULL THEN 'new' WHEN past.texts = now.texts THEN 'unchanged' ELSE 'changed' END
        AS status,
    now.n_lines,
    now.n_lines - coalesce(n_shared, 0) AS lines_added,
    coalesce(past.n_lines, 0) - coalesce(n_shared, 0) AS lines_removed
FROM deliveries now
LEFT JOIN shared USING (file_path, delivered_at)
LEFT JOIN deliveries past ON past.file_path = now.file_path AND past.delivered_at = now.previous_at
