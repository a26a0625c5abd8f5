"""Data sources and sinks: Parquet exports, stored tables and relational databases."""
