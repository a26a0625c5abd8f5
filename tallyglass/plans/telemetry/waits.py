"""Wait statistics reports for SQL Server instances.

Each snapshot stores its wait types in a single array, so they are ranked within the row and only
the top k are shuffled. Counters are reported as cumulative values, not deltas.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    col,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from tallyglass.functions.numbers import null_to_zero, ratio, truncated_ratio
from tallyglass.plans.telemetry.snapshots import SNAPSHOT_KEY

# Wait type prefixes that the diagnostic report treats as background activity.
BACKGROUND_WAIT_PREFIXES = ("SLEEP", "CLR", "XE", "BROKER")

# Idle wait types excluded from the wait share report.
SHARE_EXCLUDED_WAIT_TYPES = (
    "CLR_SEMAPHORE",
    "LAZYWRITER_SLEEP",
    "RESOURCE_QUEUE",
    "SLEEP_TASK",
    "SLEEP_SYSTEMTASK",
    "SQLTRACE_BUFFER_FLUSH",
    "WAITFOR",
)

# Idle wait types excluded by the metric collector.
METRIC_EXCLUDED_WAIT_TYPES = (
    "BROKER_EVENTHANDLER",
    "BROKER_TASK_STOP",
    "BROKER_TO_FLUSH",
    "CHECKPOINT_QUEUE",
    "CLR_AUTO_EVENT",
    "DBMIRROR_EVENTS_QUEUE",
    "DISPATCHER_QUEUE_SEMAPHORE",
    "FT_IFTS_SCHEDULER_IDLE_WAIT",
    "HADR_WORK_QUEUE",
    "ONDEMAND_TASK_QUEUE",
    "REQUEST_FOR_DEADLOCK_SEARCH",
    "RESOURCE_QUEUE",
    "SERVER_IDLE_CHECK",
    "SLEEP_DBSTARTUP",
    "SLEEP_DBTASK",
    "SLEEP_MASTERDBREADY",
    "SLEEP_MASTERMDREADY",
    "SLEEP_MASTERUPGRADED",
    "SLEEP_MSDBSTARTUP",
    "SLEEP_SYSTEMTASK",
    "SLEEP_TASK",
    "SLEEP_TEMPDBSTARTUP",
    "SNI_HTTP_ACCEPT",
    "SP_SERVER_DIAGNOSTICS_SLEEP",
    "SQLTRACE_BUFFER_FLUSH",
    "SQLTRACE_INCREMENTAL_FLUSH_SLEEP",
    "SQLTRACE_WAIT_ENTRIES",
    "WAITFOR",
    "WAIT_XTP_CKPT_CLOSE",
    "WAIT_XTP_OFFLINE_CKPT_NEW_LOG",
    "XE_DISPATCHER_JOIN",
    "XE_DISPATCHER_WAIT",
    "XE_TIMER_EVENT",
)


def top_waits(servers: DataFrame, *, k: int = 20) -> DataFrame:
    """Return the top `k` waits by time, excluding background waits and those with no tasks."""

    def is_reportable(wait: Column) -> Column:
        is_background = wait["wait_type"].rlike(
            rf"(?i)\A({'|'.join(BACKGROUND_WAIT_PREFIXES)})"
        )
        return (wait["waiting_tasks_count"] > 0) & ~is_background

    snapshot_waits = servers.select(
        *SNAPSHOT_KEY, F.filter("wait_stats", is_reportable).alias("waits")
    )
    return _explode_top_waits(snapshot_waits, k).select(
        *SNAPSHOT_KEY,
        "rank",
        "wait_type",
        ratio("wait_time_ms", 1000).alias("wait_time_sec"),
        "waiting_tasks_count",
        truncated_ratio("wait_time_ms", "waiting_tasks_count").alias("avg_wait_ms"),
    )


def wait_share(servers: DataFrame, *, k: int = 10) -> DataFrame:
    """Return the top `k` waits, each with its percentage of the snapshot's non-idle wait time."""
    sum_type = "decimal(30,0)"
    total_ms = aggregate(
        "waits.wait_time_ms",
        lit(0).cast(sum_type),
        lambda acc, wait_ms: (acc + null_to_zero(wait_ms)).cast(sum_type),
    )
    snapshot_waits = _exclude_idle_waits(servers, SHARE_EXCLUDED_WAIT_TYPES).withColumn(
        "total_ms", total_ms
    )
    percent = ratio(col("wait_time_ms").cast("double") * 100, "total_ms")
    return _explode_top_waits(snapshot_waits, k).select(
        *SNAPSHOT_KEY, "rank", "wait_type", "wait_time_ms", percent.alias("pct")
    )


def wait_metrics(servers: DataFrame, *, k: int = 20) -> DataFrame:
    """Return the top `k` non-idle waits with time, task count and average wait (0 if no tasks)."""
    avg_wait_ms = when(
        col("waiting_tasks_count") > 0,
        truncated_ratio("wait_time_ms", "waiting_tasks_count"),
    ).otherwise(0)
    return _explode_top_waits(
        _exclude_idle_waits(servers, METRIC_EXCLUDED_WAIT_TYPES), k
    ).withColumn("avg_wait_ms", avg_wait_ms)


def _exclude_idle_waits(
    servers: DataFrame, idle_wait_types: Sequence[str]
) -> DataFrame:
    non_idle_waits = F.filter(
        "wait_stats", lambda wait: ~upper(wait["wait_type"]).isin(*idle_wait_types)
    )
    return servers.select(*SNAPSHOT_KEY, non_idle_waits.alias("waits"))


def _explode_top_waits(snapshot_waits: DataFrame, k: int) -> DataFrame:
    """Explode the top `k` waits into rows, ranked by time descending (nulls last), then type."""

    def to_sort_key(wait: Column) -> Column:
        wait_ms = wait["wait_time_ms"]
        return struct(
            wait_ms.isNull(),
            bitwise_not(wait_ms),
            wait["wait_type"],
            wait.alias("wait"),
        )

    top_waits = F.slice(sort_array(transform("waits", to_sort_key)), 1, k)["wait"]
    return (
        snapshot_waits.withColumn("waits", top_waits)
        .distinct()
        .select("*", posexplode("waits").alias("place", "wait"))
        .select("*", "wait.*", (col("place") + 1).alias("rank"))
        .drop("waits", "wait", "place")
    )
