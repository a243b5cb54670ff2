SELECT file_path, line_no, symbol, accepted, f[1]::TIMESTAMP AS ts, f[2]::DOUBLE AS open_px,
    f[3]::DOUBLE AS high_px, f[4]::DOUBLE AS low_px, f[5]::DOUBLE AS close_px, f[6]::BIGINT AS volume
FROM (
    SELECT *, shape SIMILAR TO 'T[IF-]{4}[I-]' AS accepted, IF(accepted, fields, NULL) AS f
    FROM {{split_lines}}
    WHERE file_path SIMILAR TO 'spot/[^/]+/[^/]+\.csv'
)
