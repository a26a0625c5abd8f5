"""Reports on individual statement executions and their application traces."""
