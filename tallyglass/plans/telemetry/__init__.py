"""Diagnostics over snapshots of the system views of a fleet of database servers."""
