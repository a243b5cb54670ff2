SELECT file_path, line_no, coalesce(vix, flow) IS NOT NULL AS accepted,
    vix[1]::TIMESTAMP AS ts, vix[2]::DOUBLE AS vix_close,
    flow[1]::DATE AS flow_date, flow[2]::DOUBLE AS fii_net, flow[3]::DOUBLE AS dii_net
FROM (
    SELECT *,
        IF(file_path = 'aux/vix.csv' AND shape SIMILAR TO 'T[IF-]', fields, NULL) AS vix,
        IF(file_path = 'aux/flows.csv' AND shape SIMILAR TO 'D[IF-]{2}', fields, NULL) AS flow
    FROM {{split_lines}}
    WHERE file_path IN ('aux/vix.csv', 'aux/flows.csv')
)
