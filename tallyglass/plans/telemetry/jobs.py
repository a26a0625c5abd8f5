"""Entry points that run a suite of diagnostic reports and write each one under `target`."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyglass.operators.joins import union_all
from tallyglass.plans.telemetry import reports
from tallyglass.plans.telemetry.snapshots import SNAPSHOT_KEY
from tallyglass.sources.store import Store
from tallyglass.sources.tables import read_tables

Report = Callable[[SparkSession, str], DataFrame]

POSTGRES_REPORTS = (
    reports.top_statements,
    reports.table_scan_health,
    reports.table_cache_hit,
    reports.unscanned_indexes,
    reports.active_sessions,
    reports.table_sizes,
    reports.connection_counts,
)
SQLSERVER_REPORTS = (
    reports.slowest_by_total,
    reports.slowest_by_mean,
    reports.heaviest_io,
    reports.scanning_plans,
    reports.server_counters,
    reports.top_waits,
    reports.user_sessions,
    reports.blocked_sessions,
    reports.running_requests,
    reports.missing_index_advice,
    reports.unused_indexes,
    reports.fragmented_indexes,
)


def postgres_diagnostics_run(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the seven PostgreSQL reports for all servers and return row counts per snapshot."""
    inputs = (reports.STATEMENTS, reports.TABLES, reports.SESSIONS)
    return _run_report_suite(spark, source, target, inputs, POSTGRES_REPORTS)


def sqlserver_diagnostics_run(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the twelve SQL Server reports for all servers and return row counts per snapshot."""
    inputs = (reports.STATEMENTS, reports.TABLES, reports.SESSIONS, reports.SERVERS)
    return _run_report_suite(spark, source, target, inputs, SQLSERVER_REPORTS)


def _run_report_suite(
    spark: SparkSession,
    source: str,
    target: str | None,
    inputs: Sequence[str],
    suite: Sequence[Report],
) -> DataFrame:
    """Overwrite all reports in one transaction, so that readers never see a mix of two runs."""
    read_tables(spark, source, *inputs, checked=True)
    with Store(spark, target).change() as txn:
        writes_by_report = {
            report.__name__: txn.replace(report.__name__, report(spark, source))
            for report in suite
        }
    labelled_dfs = (
        write.result().select(*SNAPSHOT_KEY, lit(name).alias("report"))
        for name, write in writes_by_report.items()
    )
    return (
        union_all(labelled_dfs)
        .groupBy(*SNAPSHOT_KEY, "report")
        .agg(count("*").alias("row_count"))
    )
