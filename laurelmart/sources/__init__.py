"""Data sources and sinks: files, the awards service, databases and published tables."""
