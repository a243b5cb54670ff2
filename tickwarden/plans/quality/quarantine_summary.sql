SELECT source_table, symbol, source_file, reason, count(*) AS n_rows, min(seq) AS first_seq
FROM (
    SELECT 'spot' AS source_table, symbol, source_file, seq, IF(ts IS NULL, 'no time', NULL) AS reason
    FROM spot_bars
    UNION ALL
    SELECT 'futures', symbol, source_file, seq, IF(ts IS NULL, 'no time', NULL) FROM futures_bars
    UNION ALL
    SELECT 'options', symbol, source_file, seq,
        CASE
            WHEN ts IS NULL THEN 'no time'
            WHEN strike IS NULL OR strike < 0 THEN 'missing or negative strike'
            WHEN side IS NULL OR side NOT IN ('CE', 'PE') THEN 'side is not CE or PE'
        END
    FROM option_quotes
)
WHERE reason IS NOT NULL
GROUP BY ALL
