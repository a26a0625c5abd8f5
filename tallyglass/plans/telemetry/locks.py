"""Reports on lock waits, blocking chains and deadlocks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    explode,
    explode_outer,
    isnotnull,
    posexplode,
    size,
)

from tallyglass.functions.text import truncate_text
from tallyglass.operators.graphs import (
    MAX_EDGES_PER_TASK,
    cyclic_components,
    nearest_sinks,
    sinks,
)
from tallyglass.plans.telemetry.sessions import blocking_session_ids
from tallyglass.plans.telemetry.snapshots import (
    SNAPSHOT_KEY,
    filter_postgres,
    filter_sqlserver,
)
from tallyglass.scratch import materialize


def lock_waiters(sessions: DataFrame) -> DataFrame:
    """Return the held and requested locks and the blockers of lock-waiting PostgreSQL sessions."""
    return (
        filter_postgres(sessions)
        .filter(col("wait_event_type") == "Lock")
        .select(
            *SNAPSHOT_KEY,
            "session_id",
            "lock_requests",
            blocking_session_ids().alias("blocked_by"),
            truncate_text("query_text", 60).alias("query_text"),
        )
        .distinct()
        .withColumn("lock", explode_outer("lock_requests"))
        .select(
            *SNAPSHOT_KEY,
            "session_id",
            "lock.lock_owner_address",
            "lock.request_mode",
            (col("lock.request_status") == "GRANT").alias("granted"),
            "blocked_by",
            "query_text",
        )
    )


def blocked_sessions(sessions: DataFrame) -> DataFrame:
    """Join SQL Server lock requests, on address, to waiting tasks that have a known blocker."""

    def explode_entries(array_col: str, address_col: str) -> DataFrame:
        # Keep the array position so deduplication drops resent rows but not repeated array entries.
        exploded_df = filter_sqlserver(sessions).select(
            *SNAPSHOT_KEY, "session_id", posexplode(array_col).alias("place", "entry")
        )
        flattened_df = exploded_df.select(
            *SNAPSHOT_KEY, "session_id", "place", "entry.*"
        )
        return flattened_df.withColumnRenamed(address_col, "address").distinct()

    waits_df = (
        explode_entries("waiting_tasks", "resource_address")
        .filter(isnotnull("blocking_session_id"))
        .select(
            *SNAPSHOT_KEY,
            "address",
            col("blocking_session_id").alias("blocking_session"),
        )
    )
    locks_df = explode_entries("lock_requests", "lock_owner_address")
    return locks_df.join(waits_df, [*SNAPSHOT_KEY, "address"]).select(
        *SNAPSHOT_KEY,
        col("session_id").alias("blocked_session"),
        "blocking_session",
        "resource_type",
        "resource_description",
        "request_mode",
        "request_status",
    )


def build_wait_for_edges(sessions: DataFrame) -> DataFrame:
    """Build each snapshot's wait-for graph, where `source` waits on another session, `target`."""
    edges_df = sessions.select(
        *SNAPSHOT_KEY,
        col("session_id").alias("source"),
        explode("waiting_tasks.blocking_session_id").alias("target"),
    )
    return edges_df.filter((col("target") > 0) & (col("target") != col("source")))


def blocking_chains(
    sessions: DataFrame, *, in_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Resolve each waiting session to its nearest head (unblocked) blocker, at any depth.

    Root and depth are null when no head blocker is reachable, as in a closed deadlock cycle.
    """
    return nearest_sinks(
        build_wait_for_edges(sessions), SNAPSHOT_KEY, in_task=in_task
    ).select(
        *SNAPSHOT_KEY,
        col("node").alias("session_id"),
        col("degree").cast("int").alias("direct_blockers"),
        col("sink").alias("root_session_id"),
        col("distance").cast("int").alias("depth"),
    )


def head_blockers(
    sessions: DataFrame, *, in_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Find blockers that are not blocked themselves, with their details and blocked session counts.

    These are the sessions to investigate or kill in a blocking incident. A waiter counts toward
    every head blocker it waits on, directly or transitively. Session details are null for a head
    blocker with no row in `sessions`.
    """
    join_keys = [*SNAPSHOT_KEY, "session_id"]
    sinks_df = sinks(build_wait_for_edges(sessions), SNAPSHOT_KEY, in_task=in_task)
    head_blockers_df = materialize(
        sinks_df.toDF(*join_keys, "direct_waiters", "sessions_blocked")
    )
    details_df = sessions.select(
        *join_keys, "login_name", "program_name", "status", "query_text"
    )
    return head_blockers_df.join(
        details_df.join(head_blockers_df, join_keys, "semi").distinct(),
        join_keys,
        "left",
    )


def deadlock_cycles(
    sessions: DataFrame, *, in_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Find each set of deadlocked sessions and count the other sessions that it blocks.

    Cycles that share a session are reported as one deadlock.
    """
    return cyclic_components(
        build_wait_for_edges(sessions), SNAPSHOT_KEY, in_task=in_task
    ).select(
        *SNAPSHOT_KEY,
        array_min("members").alias("first_session_id"),
        "members",
        size("members").alias("member_count"),
        col("upstream").cast("int").alias("stuck_behind"),
    )
