"""Jobs that load, validate and maintain the tables of the reporting store."""
