"""Jobs that ingest, clean and export source files."""
