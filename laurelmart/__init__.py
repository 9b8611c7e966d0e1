"""Laurelmart: a sports awards data warehouse, loaded and maintained by Spark jobs."""

__version__ = "0.1.0"
