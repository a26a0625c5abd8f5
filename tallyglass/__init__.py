"""Spark jobs for a lender's credit data and for the telemetry of the databases that serve it."""

__version__ = "0.1.0"
