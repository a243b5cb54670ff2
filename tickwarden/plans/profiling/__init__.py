"""Jobs that profile the raw feeds for data quality issues before any repairs are applied."""
