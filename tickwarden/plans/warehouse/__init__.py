"""Jobs that load the raw tables into a warehouse and report on the loaded data."""
