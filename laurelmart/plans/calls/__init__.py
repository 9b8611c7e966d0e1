"""Jobs that analyze the recorded calls to the awards API."""
