WITH gaps AS (
    WITH spot_bars AS (
        SELECT *, line_no AS seq, file_path AS source_file FROM {{read_spot_files}} WHERE accepted
    ), futures_bars AS (
        SELECT *, line_no AS seq, file_path AS source_file FROM {{read_futures_files}} WHERE accepted
    ), option_quotes AS (
        SELECT *, line_no AS seq, file_path AS source_file FROM {{read_option_files}} WHERE accepted
    )
    SELECT 'spot' AS feed, symbol, ts, ts AS last_ts FROM {{missing_candles_spot}}
    UNION ALL
    SELECT 'futures', symbol, ts, ts FROM {{missing_candles_futures}}
    UNION ALL
    SELECT 'options', symbol, slot_ts, slot_ts + INTERVAL 5 MINUTE - INTERVAL 1 MICROSECOND
    FROM {{missing_snapshots}}
), filled AS (
    SELECT gaps.feed, gaps.symbol, gaps.ts, count(history.ts) > 0 AS in_history
    FROM gaps LEFT JOIN (SELECT DISTINCT feed, symbol, ts FROM {{feed_rows}}) history
        ON history.feed = gaps.feed AND history.symbol = gaps.symbol
        AND history.ts BETWEEN gaps.ts AND last_ts
    GROUP BY ALL
)
SELECT feed, symbol, ts::DATE AS trade_date, count(*) AS n_gaps, min(ts) AS first_gap_ts,
    max(ts) AS last_gap_ts, count(*) FILTER (in_history) AS n_in_history
FROM filled
GROUP BY ALL
