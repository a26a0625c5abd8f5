"""Reports on the connections, sessions and running requests of each server."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    isnotnull,
    sort_array,
)

from tallyglass.functions.numbers import null_to_zero, ratio, truncated_ratio
from tallyglass.functions.text import truncate_text
from tallyglass.functions.times import micros_between
from tallyglass.operators.sorting import asc, desc
from tallyglass.plans.telemetry.snapshots import (
    SNAPSHOT_KEY,
    filter_postgres,
    rank_within_snapshot,
    filter_sqlserver,
)


def blocking_session_ids() -> Column:
    """Return the distinct IDs of a session's blockers in ascending order, or an empty array."""
    blocker_ids = array_compact(col("waiting_tasks.blocking_session_id"))
    return coalesce(sort_array(array_distinct(blocker_ids)), array())


def active_sessions(sessions: DataFrame) -> DataFrame:
    """Return non-idle PostgreSQL sessions with their blockers, longest running first."""
    duration_us = micros_between("last_request_start_time", "snapshot_ts")
    active_df = (
        filter_postgres(sessions)
        .filter(~col("is_observer") & (col("status") != "idle"))
        .select(
            *SNAPSHOT_KEY,
            "session_id",
            "login_name",
            blocking_session_ids().alias("blocked_by"),
            "wait_event_type",
            "wait_event",
            "status",
            truncate_text("query_text", 80).alias("query_text"),
            "last_request_start_time",
        )
    )
    return (
        rank_within_snapshot(
            active_df,
            ["session_id"],
            [asc("last_request_start_time"), asc("session_id")],
        )
        .withColumn("duration_ms", truncated_ratio(duration_us, 1000))
        .drop("last_request_start_time")
    )


def connection_counts(sessions: DataFrame) -> DataFrame:
    """Count PostgreSQL connections by database, user and state."""
    group_cols = (*SNAPSHOT_KEY, "database_name", "login_name", "status")
    connections_df = (
        filter_postgres(sessions).select(*group_cols, "session_id").distinct()
    )
    return connections_df.groupBy(*group_cols).agg(count("*").alias("connections"))


def user_sessions(sessions: DataFrame) -> DataFrame:
    """Return SQL Server user sessions ranked by CPU time descending."""
    user_sessions_df = (
        filter_sqlserver(sessions)
        .filter("is_user_process")
        .select(
            *SNAPSHOT_KEY,
            "session_id",
            "login_name",
            "host_name",
            "program_name",
            "status",
            "cpu_time",
            "memory_usage",
            "last_request_start_time",
            "last_request_end_time",
        )
    )
    return rank_within_snapshot(
        user_sessions_df, ["session_id"], [desc("cpu_time"), asc("session_id")]
    )


def running_requests(sessions: DataFrame) -> DataFrame:
    """Return in-progress SQL Server requests, excluding the exporter's, longest running first."""
    request = col("request")
    running_df = (
        filter_sqlserver(sessions)
        .filter(~col("is_observer") & request.isNotNull() & isnotnull("query_text"))
        .select(
            *SNAPSHOT_KEY,
            "session_id",
            "request.status",
            "request.command",
            "request.cpu_time",
            "request.total_elapsed_time",
            ratio(request["total_elapsed_time"], 1000).alias("elapsed_sec"),
            "request.wait_type",
            "request.wait_time",
            "request.blocking_session_id",
            truncate_text("query_text", 500).alias("query_text"),
        )
    )
    sort_order = [desc("total_elapsed_time"), asc("session_id")]
    return rank_within_snapshot(running_df, ["session_id"], sort_order).drop(
        "total_elapsed_time"
    )


def sessions_by_status(sessions: DataFrame) -> DataFrame:
    """Return the `count` of SQL Server user sessions in each status."""
    user_sessions_df = (
        filter_sqlserver(sessions)
        .filter("is_user_process")
        .select(*SNAPSHOT_KEY, "session_id", "status")
    )
    return user_sessions_df.distinct().groupBy(*SNAPSHOT_KEY, "status").count()


def get_session_totals(sessions: DataFrame) -> DataFrame:
    """Count connections, open transactions, blocked requests and waits per SQL Server snapshot."""
    is_user_process = col("is_user_process")
    wait_types = col("waiting_tasks.wait_type")
    session_metrics = {
        "user_connections": is_user_process,
        "open_transactions": is_user_process & (col("open_transaction_count") > 0),
        "blocked_requests": col("request.blocking_session_id") > 0,
        "waiting_tasks": array_size(wait_types),
        "lock_waits": array_size(
            F.filter(wait_types, lambda wait_type: wait_type.rlike(r"(?i)\ALCK"))
        ),
    }
    count_cols = [
        null_to_zero(metric.cast("int")).alias(name)
        for name, metric in session_metrics.items()
    ]
    return (
        filter_sqlserver(sessions)
        .select(*SNAPSHOT_KEY, "session_id", *count_cols)
        .dropDuplicates([*SNAPSHOT_KEY, "session_id"])
        .groupBy(*SNAPSHOT_KEY)
        .agg(*(F.sum(name).alias(name) for name in session_metrics))
    )
