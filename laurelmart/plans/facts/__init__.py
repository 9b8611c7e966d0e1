"""Jobs that load the award fact table: rebuilds, refreshes and merges."""
