"""Structured Streaming versions of the batch jobs.

Each job reads an export as a file stream and incrementally updates tables in the store at `target`.
When restarted with the same `target`, it resumes from its checkpoint. By default it processes all
available data and returns its result; see `runner.TriggerConfig` to run continuously.
"""
