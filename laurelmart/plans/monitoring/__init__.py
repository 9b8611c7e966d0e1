"""Jobs that derive alerts and statistics from the load run log."""
