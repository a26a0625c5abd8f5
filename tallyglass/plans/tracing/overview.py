"""Fleet-level load summaries by server, calling service and wait type."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exists, when

from tallyglass.functions.numbers import null_to_zero, ratio
from tallyglass.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    to_micros,
    micros_between,
)
from tallyglass.operators.sorting import asc, desc, top_k
from tallyglass.plans.telemetry.snapshots import SNAPSHOT_KEY
from tallyglass.plans.tracing.traces import with_tags
from tallyglass.plans.tracing.workload import has_waited, compute_wait_shares


def fleet_overview(samples: DataFrame, sessions: DataFrame) -> DataFrame:
    """Summarize throughput, latency, connections, blocking and top wait per server.

    Servers present in either input are included. Throughput is measured between the server's first
    and last execution. `blocked_pct` is the percentage of its session rows that are blocked by
    another session.
    """
    value_cols = ("ts", "duration_ms", "wait_type", "wait_ms")
    executions = samples.select("sample_id", "instance", *value_cols).distinct()
    elapsed_seconds = micros_between(F.min("ts"), F.max("ts")) / to_micros(SECOND)
    call_stats = executions.groupBy("instance").agg(
        count("*").alias("calls"),
        ratio(count("*"), elapsed_seconds).alias("calls_per_second"),
        avg("duration_ms").alias("avg_ms"),
    )
    wait_shares = compute_wait_shares(executions.filter(has_waited()), "instance")
    top_wait = top_k(
        wait_shares, [desc("wait_ms"), asc("wait_type")], 1, per=["instance"]
    ).select(
        "instance",
        col("wait_type").alias("main_wait"),
        col("share_pct").alias("main_wait_pct"),
    )
    return (
        call_stats.join(_get_connection_load(sessions), "instance", "full")
        .join(top_wait, "instance", "left")
        .fillna({"calls": 0})
    )


def service_throughput(samples: DataFrame, *, period: timedelta = HOUR) -> DataFrame:
    """Aggregate database calls and time by service and period. Untagged calls get a null service."""
    executions = with_tags(samples).select(
        "sample_id",
        floor_time("ts", period).alias("period_start"),
        "service",
        "duration_ms",
        when(has_waited(), col("wait_ms")).alias("wait_ms"),
    )
    return (
        executions.distinct()
        .groupBy("period_start", "service")
        .agg(
            count("*").alias("calls"),
            (count("*") / (period / MINUTE)).alias("calls_per_minute"),
            avg("duration_ms").alias("avg_ms"),
            F.sum("duration_ms").alias("total_ms"),
            null_to_zero(F.sum("wait_ms")).alias("wait_ms"),
        )
    )


def wait_timeline(samples: DataFrame, *, period: timedelta = HOUR) -> DataFrame:
    """Break down wait time by wait type for each server and period."""
    period_start = floor_time("ts", period).alias("period_start")
    wait_samples = samples.filter(has_waited()).select(
        "sample_id", "instance", period_start, "wait_type", "wait_ms"
    )
    return compute_wait_shares(wait_samples.distinct(), "instance", "period_start")


def _get_connection_load(sessions: DataFrame) -> DataFrame:
    is_blocked = exists(
        "waiting_tasks.blocking_session_id",
        lambda blocker_id: (blocker_id > 0) & (blocker_id != col("session_id")),
    )
    return (
        sessions.select(*SNAPSHOT_KEY, "session_id", is_blocked.alias("blocked"))
        .distinct()
        .groupBy(*SNAPSHOT_KEY)
        .agg(count("*").alias("connections"), count_if("blocked").alias("blocked"))
        .groupBy("instance")
        .agg(
            F.min("connections").alias("min_connections"),
            F.max("connections").alias("max_connections"),
            ratio(F.sum("blocked") * 100, F.sum("connections")).alias("blocked_pct"),
        )
    )
