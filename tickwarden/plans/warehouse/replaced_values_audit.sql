WITH futures AS {{futures_repair_steps}}, legs AS (
    SELECT 'spot' AS source_table, 'spot' AS leg, seq, symbol, ts, NULL::DATE AS expiry, volume,
        original, corrected, anomaly_code
    FROM {{spot_repair_steps}}
    UNION ALL
    SELECT 'futures', 'near', seq, symbol, ts, near_month_expiry, near_month_volume,
        original[1:4], corrected[1:4], anomaly_code
    FROM futures
    UNION ALL
    SELECT 'futures', 'mid', seq, symbol, ts, mid_month_expiry, mid_month_volume,
        original[5:8], corrected[5:8], anomaly_code
    FROM futures
), repairs AS (
    SELECT *, 'Misplaced Value (Bit 16384)' AS deleted_reason, original AS prices,
        anomaly_code & ~(16384 + 16) AS code_before
    FROM legs
    WHERE anomaly_code & 16384 != 0
    UNION ALL
    SELECT *, 'Price Spike 3-period MA (Bit 16)', corrected, anomaly_code - 16
    FROM legs
    WHERE anomaly_code & 16 != 0
)
SELECT source_table, leg, seq, deleted_reason, symbol, ts, expiry,
    prices[1]::FLOAT AS open_px, prices[2]::FLOAT AS high_px, prices[3]::FLOAT AS low_px,
    prices[4]::FLOAT AS close_px, volume, code_before AS anomaly_code, ts::DATE AS trade_date
FROM repairs
