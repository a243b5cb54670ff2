WITH findings AS (
    SELECT symbol, 'missing_candles_spot' AS check_name FROM {{missing_candles_spot}}
    UNION ALL SELECT symbol, 'missing_candles_futures' FROM {{missing_candles_futures}}
    UNION ALL SELECT symbol, 'bad_prices' FROM {{bad_prices}}
    UNION ALL SELECT symbol, 'return_spikes' FROM {{return_spikes}}
    UNION ALL SELECT symbol, 'abnormal_spreads' FROM {{abnormal_spreads}}
    UNION ALL SELECT symbol, 'stale_windows' FROM {{stale_windows}}
    UNION ALL SELECT symbol, 'snapshot_off_grid' FROM {{snapshot_off_grid}}
    UNION ALL SELECT symbol, 'chain_completeness' FROM {{chain_completeness}}
    UNION ALL SELECT symbol, 'basis_stability' FROM {{basis_stability}}
    UNION ALL SELECT symbol, 'intrinsic_violations' FROM {{intrinsic_violations}}
    UNION ALL SELECT symbol, 'classify_spikes' FROM {{classify_spikes}}
    UNION ALL SELECT symbol, 'export_isolated_bars' FROM {{export_isolated_bars}}
    UNION ALL SELECT symbol, 'export_isolated_options' FROM {{export_isolated_options}}
), checklist AS (
    SELECT symbol, unnest([
        'missing_candles_spot', 'missing_candles_futures', 'bad_prices', 'return_spikes',
        'abnormal_spreads', 'stale_windows', 'snapshot_off_grid', 'chain_completeness',
        'basis_stability', 'intrinsic_violations', 'classify_spikes', 'export_isolated_bars',
        'export_isolated_options'
    ]) AS check_name
    FROM (SELECT DISTINCT symbol FROM {{feed_rows}})
)
SELECT symbol, check_name, count(findings.symbol) AS n_findings
FROM checklist LEFT JOIN findings USING (symbol, check_name)
GROUP BY ALL
