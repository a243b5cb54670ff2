-- Every row of the summarized tables of a warehouse.
WITH codes AS {{market_codes}}, markets AS (
    SELECT * FROM codes
    UNION ALL
    SELECT * FROM codes WHERE source_table = 'futures' -- once more for the second leg
)
SELECT source_table AS table_name, seq, ts::DATE AS trade_date, anomaly_code FROM markets
UNION ALL
SELECT 'anomaly_' || source_table, seq, ts::DATE, anomaly_code FROM markets WHERE anomaly_code > 0
UNION ALL
SELECT table_name, seq, trade_date, 0 FROM {{load_aux_series}}
UNION ALL
SELECT 'deleted_' || source_table, seq, trade_date, anomaly_code FROM {{replaced_values_audit}}
UNION ALL
SELECT 'anomaly_report', seq, ts::DATE, anomaly_code
FROM codes JOIN {{fault_descriptions}} faults ON anomaly_code & anomaly_bit != 0
