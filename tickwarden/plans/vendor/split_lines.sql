-- The data lines of the latest deliveries. "shape" has one letter per field: T for a time, D for a
-- date, I for an integer, F for a decimal with a point, - for an empty field and ? for any other.
SELECT file_path, delivered_at, line_no, split_part(file_path, '/', 2) AS symbol,
    [nullif(cell, '') FOR cell IN cells] AS fields,
    array_to_string([
        CASE
            WHEN cell = '' THEN '-'
            WHEN cell SIMILAR TO '-?[0-9]{1,18}' THEN 'I'
            WHEN cell SIMILAR TO '-?[0-9]{1,18}\.[0-9]+' THEN 'F'
            WHEN cell NOT SIMILAR TO '[0-9]{4}-.*' OR cell LIKE '0000%' THEN '?'
            WHEN strftime(try_cast(cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = cell THEN 'T'
            WHEN strftime(try_cast(cell AS TIMESTAMP), '%Y-%m-%d') = cell THEN 'D'
            ELSE '?'
        END
        FOR cell IN cells
    ], '') AS shape
FROM (SELECT *, string_split(regexp_replace(line_text, '\r$', ''), ',') AS cells FROM {{latest_lines}})
WHERE line_no != 1 AND cells != ['']
