-- Each feed and symbol with every trading day from its first date to its last.
SELECT feed, symbol, cal_date AS trade_date,
    cal_date + session_start::TIME AS opens, cal_date + session_end::TIME AS closes
FROM (
    SELECT feed, symbol, min(ts)::DATE AS first_date, max(ts)::DATE AS last_date
    FROM {{feed_rows}}
    GROUP BY ALL
) JOIN trading_calendar ON cal_date BETWEEN first_date AND last_date
WHERE is_trading_day AND session_start IS NOT NULL AND session_end IS NOT NULL
