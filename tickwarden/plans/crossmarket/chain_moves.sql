-- Per snapshot, the median change of the synthetic future from each pair to the next.
SELECT symbol, ts, count(*) AS n_pairs, count(change) AS n_changes,
    (quantile_disc(change, 0.5) - quantile_disc(-change, 0.5)) / 2 AS delta_o
FROM (
    SELECT symbol, ts,
        synthetic - lag(synthetic) OVER (
            PARTITION BY symbol, expiry, strike ORDER BY ts, call_seq, put_seq
        ) AS change
    FROM {{pair_calls_puts}}
)
GROUP BY ALL
