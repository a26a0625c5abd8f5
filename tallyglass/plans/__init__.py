"""Batch pipelines, organized by domain.

In each package, entry points take a SparkSession and data locations: those in `reports` are
read-only, and those in `jobs` write to a store. The other modules implement the logic as DataFrame
transformations, and `duckdb_sql` provides equivalent SQL that the tests use as a reference.
"""
