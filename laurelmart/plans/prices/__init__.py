"""Jobs that load and validate daily share prices."""
