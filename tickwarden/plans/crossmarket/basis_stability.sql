SELECT *, avg(basis) OVER history + 3 * stddev_samp(basis) OVER history AS basis_limit
FROM (
    SELECT s.seq AS spot_seq, f.seq AS futures_seq, symbol, ts, near_month_close - close_px AS basis
    FROM spot_bars s JOIN futures_bars f USING (symbol, ts)
)
WINDOW history AS (PARTITION BY symbol)
QUALIFY abs(basis) > basis_limit
