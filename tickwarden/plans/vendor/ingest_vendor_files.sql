-- The accepted lines stand in for the raw tables.
WITH spot_bars AS (
    SELECT *, row_number() OVER (ORDER BY file_path, line_no) AS seq
    FROM {{read_spot_files}} WHERE accepted
), futures_bars AS (
    SELECT *, row_number() OVER (ORDER BY file_path, line_no) AS seq
    FROM {{read_futures_files}} WHERE accepted
), option_quotes AS (
    SELECT *, row_number() OVER (ORDER BY file_path, line_no) AS seq
    FROM {{read_option_files}} WHERE accepted
), aux AS (
    SELECT *, line_no AS seq FROM {{read_aux_files}}
), vol_index AS (
    SELECT seq, ts, vix_close FROM aux WHERE ts IS NOT NULL
), investor_flows AS (
    SELECT seq, flow_date, fii_net, dii_net FROM aux WHERE flow_date IS NOT NULL
)
SELECT * FROM {{rebuild_warehouse}}
