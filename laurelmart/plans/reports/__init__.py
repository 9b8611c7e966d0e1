"""Reports on awards, teams and careers."""
