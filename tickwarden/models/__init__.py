"""Models fitted to market data: carry rates, smiles, implied volatility and bad ticks."""
