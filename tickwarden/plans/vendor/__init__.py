"""Jobs that read vendor CSV files and load them into tables."""
