SELECT file_path, line_no, symbol, accepted, f[1]::TIMESTAMP AS ts,
    f[2]::DATE AS near_month_expiry, f[3]::DOUBLE AS near_month_open, f[4]::DOUBLE AS near_month_high,
    f[5]::DOUBLE AS near_month_low, f[6]::DOUBLE AS near_month_close, f[7]::BIGINT AS near_month_volume,
    f[8]::DATE AS mid_month_expiry, f[9]::DOUBLE AS mid_month_open, f[10]::DOUBLE AS mid_month_high,
    f[11]::DOUBLE AS mid_month_low, f[12]::DOUBLE AS mid_month_close, f[13]::BIGINT AS mid_month_volume
FROM (
    SELECT *, shape SIMILAR TO 'T([D-][IF-]{4}[I-]){2}' AS accepted, IF(accepted, fields, NULL) AS f
    FROM {{split_lines}}
    WHERE file_path SIMILAR TO 'futures/[^/]+/[^/]+\.csv'
)
