"""Data quality checks for records that a load would drop, duplicate or fail on."""
