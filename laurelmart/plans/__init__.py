"""Warehouse batch jobs, grouped by domain."""
