SELECT *, unnest(generate_series(opens, closes, INTERVAL 1 MINUTE)) AS ts FROM {{expected_sessions}}
