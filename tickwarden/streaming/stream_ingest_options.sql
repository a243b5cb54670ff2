SELECT symbol, source_file, count(*) FILTER (storable) AS n_stored,
    count(*) FILTER (storable AND (low_px > high_px OR close_px > high_px OR close_px < low_px))
        AS n_flagged,
    count(*) - n_stored AS n_quarantined
FROM (SELECT *, ts IS NOT NULL AND strike >= 0 AND side IN ('CE', 'PE') AS storable FROM option_quotes)
GROUP BY symbol, source_file
