"""Maintenance jobs that audit, repair and partition an existing fact table."""
