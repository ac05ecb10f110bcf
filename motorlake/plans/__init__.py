"""Jobs that load the data lake and keep it up to date."""
