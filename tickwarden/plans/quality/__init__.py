"""Jobs that flag row-level anomalies and report on them."""
