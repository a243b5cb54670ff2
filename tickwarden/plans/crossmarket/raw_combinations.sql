WITH spot AS (SELECT * FROM spot_bars), futures AS (SELECT * FROM futures_bars)
SELECT * FROM {{market_combinations}}
