SELECT symbol, ts, n_pairs, n_changes, round(delta_o, 4) AS delta_o FROM {{chain_moves}}
