"""Metric time series collection from snapshots, and the dashboard and alerts built on it."""
