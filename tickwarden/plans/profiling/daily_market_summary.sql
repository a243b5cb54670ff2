SELECT *
FROM (
    SELECT symbol, ts::DATE AS trade_date, arg_min(open_px, ts) AS open_px, max(high_px) AS high_px,
        min(low_px) AS low_px, arg_max(close_px, ts) AS close_px, sum(volume)::BIGINT AS spot_volume
    FROM {{last_sent_spot}}
    GROUP BY ALL
) spot LEFT JOIN (
    SELECT symbol, ts::DATE AS trade_date, sum(near_month_volume)::BIGINT AS futures_volume
    FROM {{last_sent_futures}}
    GROUP BY ALL
) futures USING (symbol, trade_date) LEFT JOIN (
    SELECT symbol, ts::DATE AS trade_date,
        (sum(volume) FILTER (side = 'CE'))::BIGINT AS call_volume,
        (sum(volume) FILTER (side = 'PE'))::BIGINT AS put_volume
    FROM {{last_sent_quotes}}
    GROUP BY ALL
) quotes USING (symbol, trade_date) LEFT JOIN (
    SELECT ts::DATE AS trade_date, arg_max(vix_close, ts) AS vix_close
    FROM (SELECT * FROM vol_index QUALIFY seq = max(seq) OVER (PARTITION BY ts))
    GROUP BY ALL
) vix USING (trade_date) LEFT JOIN (
    SELECT flow_date AS trade_date, fii_net, dii_net
    FROM investor_flows
    QUALIFY seq = max(seq) OVER (PARTITION BY flow_date)
) flows USING (trade_date)
