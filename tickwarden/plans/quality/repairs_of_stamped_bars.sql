-- Both repairs, applied to the including query's "stamped" bars. Prices are lists that start with
-- open, high, low and close. 0/0 is NaN here, which is turned into null before any comparison.
WITH judged AS (
    SELECT *,
        (nullif(move_in, 'NaN') > 0.01 AND move_out < -0.01)
        OR (move_in < -0.01 AND nullif(move_out, 'NaN') > 0.01) AS misplaced
    FROM stamped
), filled AS (
    SELECT *, IF(misplaced, lag(original) OVER (PARTITION BY symbol ORDER BY seq), original) AS corrected
    FROM judged
), tested AS (
    SELECT *,
        (corrected[2] - corrected[3]) / nullif(corrected[3], 0) > 0.01
        OR nullif(abs(corrected[4] / lag(corrected[4]) OVER arrival - 1), 'NaN') > 0.01 AS spiking,
        list(corrected) OVER (arrival ROWS 2 PRECEDING) AS recent
    FROM filled
    WINDOW arrival AS (PARTITION BY symbol ORDER BY seq)
)
SELECT *,
    IF(spiking,
       [list_avg([bar[i] FOR bar IN recent]) FOR i IN range(1, len(corrected) + 1)],
       corrected) AS repaired,
    (raw_code + IF(misplaced, 16384, 0) + IF(spiking, 16, 0))::INTEGER AS anomaly_code
FROM tested
