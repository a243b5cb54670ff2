-- Every combination of the including query's "spot" and "futures" bars with an option pair and a
-- volatility reading, with its errors, its limits and the market that it blames.
WITH joined AS (
    SELECT pairs.*, s.seq AS spot_seq, f.seq AS futures_seq, v.seq AS vix_seq,
        s.close_px AS spot_close, near_month_close AS near_close, vix_close,
        (epoch_us(near_month_expiry + TIME '15:30') - epoch_us(ts)) / 1e6 / 31536000 AS t_years
    FROM {{pair_calls_puts}} pairs
    JOIN spot s USING (symbol, ts)
    JOIN futures f USING (symbol, ts)
    JOIN vol_index v USING (ts)
), measured AS (
    SELECT *,
        near_close - spot_close * exp(0.053 * t_years) AS e_sf,
        synthetic - (near_close - strike) * exp(-0.065 * t_years) AS e_fo,
        synthetic - (spot_close * exp(0.053 * t_years) - strike) * exp(-0.065 * t_years) AS e_so,
        20 * vix_close / 15 AS limit_sf,
        50 * vix_close / 15 AS limit_opt
    FROM joined
)
SELECT *,
    CASE
        WHEN abs(e_sf) > limit_sf AND abs(e_so) > limit_opt AND abs(e_fo) <= limit_opt THEN 'spot'
        WHEN abs(e_sf) > limit_sf AND abs(e_fo) > limit_opt AND abs(e_so) <= limit_opt THEN 'futures'
    END AS market
FROM measured
