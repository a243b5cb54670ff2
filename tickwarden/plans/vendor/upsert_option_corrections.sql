WITH history AS (
    SELECT symbol, expiry, ts, strike, side,
        struct_pack(open_px, high_px, low_px, close_px, volume, oi, iv) AS stored
    FROM {{last_sent_quotes}}
), corrections AS (
    SELECT symbol, expiry, ts, strike, side,
        struct_pack(open_px, high_px, low_px, close_px, volume, oi, iv) AS corrected
    FROM {{read_option_files}} parsed JOIN {{latest_lines}} lines USING (file_path, line_no)
    WHERE accepted
    QUALIFY row_number() OVER (
        PARTITION BY symbol, expiry, ts, strike, side
        ORDER BY delivered_at DESC, file_path DESC, line_no DESC
    ) = 1
)
SELECT symbol, expiry, ts, strike, side, unnest(coalesce(corrected, stored)),
    CASE
        WHEN corrected IS NULL THEN 'kept'
        WHEN stored IS NULL THEN 'inserted'
        WHEN stored IS NOT DISTINCT FROM corrected THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM history FULL JOIN corrections USING (symbol, expiry, ts, strike, side)
WHERE strike IS NOT NULL AND side IS NOT NULL
