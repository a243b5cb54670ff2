SELECT seq, bars.symbol, bars.ts, open_px::FLOAT AS open_px, high_px::FLOAT AS high_px,
    low_px::FLOAT AS low_px, bars.close_px::FLOAT AS close_px, volume, codes.anomaly_code,
    bars.ts::DATE AS trade_date
FROM {{validate_spot}} bars JOIN {{validate_triangulation}} codes USING (seq)
WHERE source_table = 'spot'
