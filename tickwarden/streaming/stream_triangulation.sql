SELECT market, symbol, ts FROM {{export_isolated_bars}}
