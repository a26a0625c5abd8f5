"""Read-only entry points for reports on the executions and spans in `source`.

Extra keyword options are forwarded to the underlying report function; see it for details.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyglass.plans.telemetry.reports import SESSIONS
from tallyglass.plans.tracing import overview, traces, workload
from tallyglass.sources.tables import read_tables

SAMPLES = "query_samples"
SPANS = "trace_spans"


def query_tags(spark: SparkSession, source: str) -> DataFrame:
    """Parse each logged statement into caller tags, trace IDs and SQL without the tag comment."""
    return traces.extract_query_tags(*read_tables(spark, source, SAMPLES))


def trace_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Join each execution to the application call that issued it, with the durations of both."""
    return traces.correlate_with_spans(*read_tables(spark, source, SAMPLES, SPANS))


def endpoint_database_time(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return application time, database time and database wait time per endpoint."""
    return traces.get_endpoint_times(
        *read_tables(spark, source, SAMPLES, SPANS), **options
    )


def service_call_paths(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return the service map, with one row per service call path found in the traces."""
    return traces.build_call_paths(*read_tables(spark, source, SPANS), **options)


def workload_profile(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return hourly fleet-wide workload metrics per statement, with literals masked."""
    return workload.workload_profile(*read_tables(spark, source, SAMPLES), **options)


def server_statement_profile(spark: SparkSession, source: str) -> DataFrame:
    """Rank each server's masked statements by total time, with CPU, reads, rows and top waits."""
    return workload.server_statement_profile(*read_tables(spark, source, SAMPLES))


def wait_profile(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return hourly wait time by wait type for each masked statement."""
    return workload.build_wait_profile(*read_tables(spark, source, SAMPLES), **options)


def slow_query_log(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return executions that meet the slow query threshold, with a plan capture flag."""
    return workload.slow_query_log(*read_tables(spark, source, SAMPLES), **options)


def latency_percentile_estimate(spark: SparkSession, source: str) -> DataFrame:
    """Return approximate p95 latency per server and for the whole fleet."""
    return workload.compute_latency_percentiles(*read_tables(spark, source, SAMPLES))


def fleet_overview(spark: SparkSession, source: str) -> DataFrame:
    """Summarize throughput, average latency, connections, blocking and top wait per server."""
    return overview.fleet_overview(*read_tables(spark, source, SAMPLES, SESSIONS))


def service_throughput(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return hourly database call counts and time per calling service."""
    return overview.service_throughput(*read_tables(spark, source, SAMPLES), **options)


def wait_timeline(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return hourly wait time by wait type for each server."""
    return overview.wait_timeline(*read_tables(spark, source, SAMPLES), **options)
