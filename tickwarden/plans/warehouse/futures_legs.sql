-- The including query's "wide" futures bars with one row per leg.
SELECT *, 'near' AS contract_type, near_month_expiry AS expiry, near_month_open AS open_px,
    near_month_high AS high_px, near_month_low AS low_px, near_month_close AS close_px,
    near_month_volume AS volume
FROM wide
UNION ALL
SELECT *, 'mid', mid_month_expiry, mid_month_open, mid_month_high, mid_month_low, mid_month_close,
    mid_month_volume
FROM wide
