SELECT file_path, string_split(file_path, '/')[-1] AS file_name, sha256(content) AS sha256,
    strlen(content) AS n_bytes
FROM (
    SELECT file_path, string_agg(line_text || chr(10), '' ORDER BY line_no) AS content
    FROM {{latest_lines}}
    WHERE file_path LIKE '%.csv'
    GROUP BY ALL
)
