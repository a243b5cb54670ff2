WITH remaining AS (
    SELECT *, row_number() OVER (ORDER BY source_file, position_no) AS seq
    FROM (
        SELECT source_file, seq AS position_no, 'history' AS origin, symbol, ts,
            open_px, high_px, low_px, close_px, volume
        FROM spot_bars
        WHERE source_file NOT IN (
            SELECT file_path FROM vendor_lines WHERE file_path SIMILAR TO 'spot/[^/]+/[^/]+\.csv'
        )
        UNION ALL
        SELECT file_path, line_no, 'vendor', symbol, ts, open_px, high_px, low_px, close_px, volume
        FROM {{read_spot_files}}
        WHERE accepted
    )
), validated AS (
    WITH spot_bars AS (SELECT * FROM remaining) SELECT * FROM {{validate_spot}}
)
SELECT source_file, position_no, origin, validated.* EXCLUDE (seq), validated.ts::DATE AS trade_date
FROM remaining JOIN validated USING (seq)
