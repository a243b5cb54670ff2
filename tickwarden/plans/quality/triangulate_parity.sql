WITH spot AS {{validate_spot}}, futures AS {{validate_futures}}
SELECT DISTINCT symbol, ts, IF(market = 'spot', 256, 512) AS anomaly_bit
FROM {{market_combinations}}
WHERE market IS NOT NULL
