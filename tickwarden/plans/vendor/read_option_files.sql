SELECT file_path, line_no, symbol, expiry, accepted, f[1]::TIMESTAMP AS ts, f[2]::BIGINT AS strike,
    f[3] AS side, f[4]::DOUBLE AS open_px, f[5]::DOUBLE AS high_px, f[6]::DOUBLE AS low_px,
    f[7]::DOUBLE AS close_px, f[8]::BIGINT AS volume, f[9]::BIGINT AS oi, f[10]::DOUBLE AS iv
FROM (
    SELECT *,
        regexp_extract(file_path, '/(\d{4}-\d\d-\d\d_\d{4}-\d\d-\d\d)\.csv$', 1) AS dates,
        IF(year(try_cast(dates[:10] AS DATE)) > 0 AND year(try_cast(dates[12:] AS DATE)) > 0,
           try_cast(dates[12:] AS DATE), NULL) AS expiry,
        expiry IS NOT NULL AND shape SIMILAR TO 'T[I-].[IF-]{4}[I-]{2}[IF-]' AS accepted,
        IF(accepted, fields, NULL) AS f
    FROM {{split_lines}}
    WHERE file_path SIMILAR TO 'options/[^/]+/[^/]+\.csv'
)
