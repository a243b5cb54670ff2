SELECT 'vix' AS table_name, seq, ts::DATE AS trade_date, ts, vix_close::FLOAT AS vix_close,
    NULL::FLOAT AS fii_net, NULL::FLOAT AS dii_net
FROM vol_index
WHERE ts IS NOT NULL
UNION ALL
SELECT 'fii_dii', seq, flow_date, NULL, NULL, fii_net::FLOAT, dii_net::FLOAT
FROM investor_flows
WHERE flow_date IS NOT NULL
