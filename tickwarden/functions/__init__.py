"""Column expressions for anomaly codes, exchange time, price arithmetic and option pricing."""
