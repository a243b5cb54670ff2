-- The rows that remain are numbered anew in file order, with odd numbers for the vendor's.
WITH delivered AS (
    SELECT DISTINCT file_path FROM vendor_lines
    WHERE file_path SIMILAR TO '(spot|futures|options)/[^/]+/[^/]+\.csv'
), spot AS (
    SELECT * FROM spot_bars
    WHERE source_file NOT IN (FROM delivered WHERE file_path LIKE 'spot/%')
    UNION ALL BY NAME
    SELECT *, file_path AS source_file FROM {{read_spot_files}} WHERE accepted
), futures AS (
    SELECT * FROM futures_bars
    WHERE source_file NOT IN (FROM delivered WHERE file_path LIKE 'futures/%')
    UNION ALL BY NAME
    SELECT *, file_path AS source_file FROM {{read_futures_files}} WHERE accepted
), quotes AS (
    SELECT * FROM option_quotes
    WHERE source_file NOT IN (FROM delivered WHERE file_path LIKE 'options/%')
    UNION ALL BY NAME
    SELECT *, file_path AS source_file FROM {{read_option_files}} WHERE accepted
), aux AS {{read_aux_files}}, readings AS (
    SELECT 2 * seq AS seq, ts, vix_close FROM vol_index old
    WHERE NOT EXISTS (FROM aux WHERE aux.ts::DATE = old.ts::DATE)
    UNION ALL
    SELECT 2 * line_no + 1, ts, vix_close FROM aux WHERE ts IS NOT NULL
), flows AS (
    SELECT 2 * seq AS seq, flow_date, fii_net, dii_net FROM investor_flows old
    WHERE NOT EXISTS (FROM aux WHERE aux.flow_date = old.flow_date)
    UNION ALL
    SELECT 2 * line_no + 1, flow_date, fii_net, dii_net FROM aux WHERE flow_date IS NOT NULL
), stored AS (
    WITH spot_bars AS (
        SELECT * EXCLUDE (seq),
            2 * row_number() OVER (ORDER BY source_file, seq, line_no) + (seq IS NULL)::INT AS seq
        FROM spot
    ), futures_bars AS (
        SELECT * EXCLUDE (seq),
            2 * row_number() OVER (ORDER BY source_file, seq, line_no) + (seq IS NULL)::INT AS seq
        FROM futures
    ), option_quotes AS (
        SELECT * EXCLUDE (seq),
            2 * row_number() OVER (ORDER BY source_file, seq, line_no) + (seq IS NULL)::INT AS seq
        FROM quotes
    ), vol_index AS (FROM readings), investor_flows AS (FROM flows)
    SELECT * FROM {{stored_rows}}
)
SELECT table_name, trade_date, count(*) AS n_rows, sum(anomaly_code)::BIGINT AS code_sum,
    count(*) FILTER (seq % 2 = 1) AS n_vendor
FROM stored
GROUP BY ALL
