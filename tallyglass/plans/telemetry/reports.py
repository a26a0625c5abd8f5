"""Read-only entry points that report on the server snapshots in `source`.

Reports are computed per server and snapshot. Additional keyword options are forwarded to the
function that builds the report and are documented there.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyglass.plans.telemetry import (
    diagnosis,
    indexes,
    locks,
    servers,
    sessions,
    statements,
    tables,
    waits,
)
from tallyglass.sources.tables import read_tables

STATEMENTS = "statement_stats"
SESSIONS = "session_stats"
SERVERS = "server_stats"
TABLES = "table_stats"


def top_statements(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return the top 20 PostgreSQL statements by total execution time."""
    return statements.top_statements(*read_tables(spark, source, STATEMENTS), **options)


def slowest_by_total(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return the top SQL Server statements by total elapsed time, overall and for the last hour."""
    return statements.slowest_by_total(
        *read_tables(spark, source, STATEMENTS), **options
    )


def slowest_by_mean(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return the top 10 frequently executed SQL Server statements by mean elapsed time."""
    return statements.slowest_by_mean(
        *read_tables(spark, source, STATEMENTS), **options
    )


def heaviest_io(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return the top 10 SQL Server statements by total logical reads."""
    return statements.heaviest_io(*read_tables(spark, source, STATEMENTS), **options)


def statement_metrics(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return the 20 slowest SQL Server statements with their database and per-execution cost."""
    return statements.statement_metrics(
        *read_tables(spark, source, STATEMENTS, SERVERS), **options
    )


def scanning_plans(spark: SparkSession, source: str) -> DataFrame:
    """Return cached plans with a table or index scan, and their statements' elapsed time."""
    return statements.scanning_plans(*read_tables(spark, source, SERVERS, STATEMENTS))


def statement_interval_load(spark: SparkSession, source: str) -> DataFrame:
    """Return each statement's call count and elapsed time between consecutive snapshots."""
    return statements.compute_interval_load(*read_tables(spark, source, STATEMENTS))


def active_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Return non-idle PostgreSQL sessions with their blockers and duration."""
    return sessions.active_sessions(*read_tables(spark, source, SESSIONS))


def connection_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count PostgreSQL connections by database, user and state."""
    return sessions.connection_counts(*read_tables(spark, source, SESSIONS))


def user_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Return SQL Server user sessions ranked by CPU time descending."""
    return sessions.user_sessions(*read_tables(spark, source, SESSIONS))


def sessions_by_status(spark: SparkSession, source: str) -> DataFrame:
    """Count SQL Server user sessions by status."""
    return sessions.sessions_by_status(*read_tables(spark, source, SESSIONS))


def running_requests(spark: SparkSession, source: str) -> DataFrame:
    """Return in-progress SQL Server requests, longest running first."""
    return sessions.running_requests(*read_tables(spark, source, SESSIONS))


def lock_waiters(spark: SparkSession, source: str) -> DataFrame:
    """Return the held and requested locks and the blockers of lock-waiting PostgreSQL sessions."""
    return locks.lock_waiters(*read_tables(spark, source, SESSIONS))


def blocked_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Return blocked SQL Server sessions with their blockers and the contended resources."""
    return locks.blocked_sessions(*read_tables(spark, source, SESSIONS))


def blocking_chains(spark: SparkSession, source: str, **options) -> DataFrame:
    """Resolve each blocked session to the head blocker of its chain."""
    return locks.blocking_chains(*read_tables(spark, source, SESSIONS), **options)


def head_blockers(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return the head blockers and the number of sessions that each one blocks."""
    return locks.head_blockers(*read_tables(spark, source, SESSIONS), **options)


def deadlock_cycles(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return each deadlock with its members and the number of other sessions that it blocks."""
    return locks.deadlock_cycles(*read_tables(spark, source, SESSIONS), **options)


def server_health(spark: SparkSession, source: str) -> DataFrame:
    """Summarize connections, blocking, waits and counters in one row per SQL Server snapshot."""
    return servers.server_health(*read_tables(spark, source, SESSIONS, SERVERS))


def server_counters(spark: SparkSession, source: str) -> DataFrame:
    """Return the key performance counters."""
    return servers.server_counters(*read_tables(spark, source, SERVERS))


def buffer_hit_ratio(spark: SparkSession, source: str) -> DataFrame:
    """Return the buffer cache hit percentage, computed from the counter and its base counter."""
    return servers.buffer_hit_ratio(*read_tables(spark, source, SERVERS))


def buffer_pool_usage(spark: SparkSession, source: str) -> DataFrame:
    """Return the buffer pool memory usage of each database."""
    return servers.buffer_pool_usage(*read_tables(spark, source, SERVERS))


def top_waits(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return the top 20 wait types by wait time."""
    return waits.top_waits(*read_tables(spark, source, SERVERS), **options)


def wait_share(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return the top 10 wait types with their share of total wait time."""
    return waits.wait_share(*read_tables(spark, source, SERVERS), **options)


def wait_metrics(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return the top 20 non-idle wait types with their wait time, task count and mean wait."""
    return waits.wait_metrics(*read_tables(spark, source, SERVERS), **options)


def table_scan_health(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return scan and dead row statistics for each PostgreSQL table."""
    return tables.get_scan_health(*read_tables(spark, source, TABLES), **options)


def table_cache_hit(spark: SparkSession, source: str) -> DataFrame:
    """Return each PostgreSQL table's cache hit percentage alongside the server-wide value."""
    return tables.get_table_cache_hit_ratio(*read_tables(spark, source, TABLES))


def overall_cache_hit(spark: SparkSession, source: str) -> DataFrame:
    """Return each PostgreSQL server's cache hit ratio across all its tables."""
    return tables.overall_cache_hit(*read_tables(spark, source, TABLES))


def table_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Return PostgreSQL tables ranked by size, in human-readable units."""
    return tables.get_table_sizes(*read_tables(spark, source, TABLES))


def unscanned_indexes(spark: SparkSession, source: str) -> DataFrame:
    """Return PostgreSQL indexes that were never scanned, largest first."""
    return indexes.find_unscanned_indexes(*read_tables(spark, source, TABLES))


def unused_indexes(spark: SparkSession, source: str) -> DataFrame:
    """Return SQL Server indexes with no reads, ranked by update count descending."""
    return indexes.find_unused_indexes(*read_tables(spark, source, TABLES))


def fragmented_indexes(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return large, fragmented SQL Server indexes that are candidates for a rebuild."""
    return indexes.find_fragmented_indexes(
        *read_tables(spark, source, TABLES), **options
    )


def missing_index_advice(spark: SparkSession, source: str) -> DataFrame:
    """Rank SQL Server's missing index suggestions by expected gain and propose a name for each."""
    return indexes.missing_index_advice(*read_tables(spark, source, TABLES))


def missing_index_impact(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return each server's top 10 index suggestions by estimated impact."""
    return indexes.missing_index_impact(
        *read_tables(spark, source, TABLES, SERVERS), **options
    )


def index_recommendations(spark: SparkSession, source: str) -> DataFrame:
    """Return the DDL and target database for each server's currently suggested indexes."""
    return indexes.build_index_recommendations(
        *read_tables(spark, source, TABLES, SERVERS)
    )


def slow_query_diagnosis(spark: SparkSession, source: str) -> DataFrame:
    """Rank SQL Server statements slowest first, with scanned tables and an index for each table."""
    return diagnosis.diagnose_statements(
        *read_tables(spark, source, STATEMENTS, SERVERS, TABLES)
    )
