"""Panel definitions for the monitoring dashboard."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from tallyglass.plans.metrics.thresholds import (
    BLOCKED_PROCESSES_SCALE,
    DEADLOCK_RATE_SCALE,
    OPEN_TRANSACTIONS_SCALE,
    PAGE_LIFE_SCALE,
    PENDING_GRANTS_SCALE,
    ColourScale,
)


@dataclass(frozen=True)
class Line:
    """A panel's query for a single metric.

    Plots the value, or the `rate`, of each series selected by `match`. `top` keeps the top k series
    per step; `combine` aggregates them into one line. `{name}` in `legend` is a label placeholder.
    """

    metric: str
    legend: str
    rate: bool = False
    match: Mapping[str, str] = field(default_factory=dict)
    top: int | None = None
    combine: str | None = None


@dataclass(frozen=True)
class Panel:
    """A chart, or a `stat` panel showing only the last value. `scale` maps values to colours."""

    title: str
    lines: tuple[Line, ...]
    kind: str = "chart"
    scale: ColourScale | None = None


def _stat_panel(title: str, line: Line, scale: ColourScale | None = None) -> Panel:
    return Panel(title, (line,), "stat", scale)


def _chart_panel(title: str, *lines: Line, scale: ColourScale | None = None) -> Panel:
    return Panel(title, lines, "chart", scale)


def _line(metric_suffix: str, legend: str, **options) -> Line:
    return Line(f"sqlserver_{metric_suffix}", legend, **options)


_FILE_LEGEND = "{direction} - {logical_filename}"
_QUERY_LEGEND = "[{db_name}] {query_text}"
_TABLE_LEGEND = "{db_name}.{table_name}"
_MIN_PAGE_LIFE_LINE = _line("page_life_expectancy_seconds", "PLE", combine="min")

# The default dashboard: sections and panels in display order, with each panel's metric names and
# legend templates.
DASHBOARD: Mapping[str, tuple[Panel, ...]] = {
    "Overview": (
        _stat_panel("Uptime (s)", _line("computer_uptime", "uptime")),
        _stat_panel("CPUs", _line("cpu_count", "CPUs")),
        _stat_panel(
            "Databases Online",
            _line(
                "database_count",
                "online",
                combine="sum",
                match={"database_status": "online"},
            ),
        ),
        _stat_panel(
            "Blocked Processes",
            _line("processes_blocked", "blocked"),
            BLOCKED_PROCESSES_SCALE,
        ),
        _stat_panel(
            "Deadlock Rate /s",
            _line("deadlock_rate_per_s", "deadlocks/s"),
            DEADLOCK_RATE_SCALE,
        ),
        _stat_panel("Memory Usage (KB)", _line("memory_usage_KB_", "memory")),
        _stat_panel("Page Life Expectancy (s)", _MIN_PAGE_LIFE_LINE, PAGE_LIFE_SCALE),
        _stat_panel(
            "Active Sessions", _line("sessions_count", "sessions", combine="sum")
        ),
        _stat_panel(
            "Open Transactions",
            _line("sessions_open_transactions", "open tx"),
            OPEN_TRANSACTIONS_SCALE,
        ),
        _stat_panel(
            "Memory Grants Pending",
            _line("memory_grants_pending_count", "grants"),
            PENDING_GRANTS_SCALE,
        ),
        _stat_panel(
            "Batch Requests /s", _line("batch_request_rate_per_second", "batches/s")
        ),
        _stat_panel("User Connections", _line("user_connection_count", "connections")),
    ),
    "Sessions & Connections": (
        _chart_panel("Active Sessions by Status", _line("sessions_count", "{status}")),
        _chart_panel(
            "Open Transactions & Blocked Requests",
            _line("sessions_open_transactions", "open transactions"),
            _line("sessions_blocked_requests", "blocked requests"),
        ),
        _chart_panel(
            "Login / Logout Rate (/s)",
            _line("login_rate_per_s", "logins/s"),
            _line("logout_rate_per_s", "logouts/s"),
        ),
        _chart_panel(
            "Lock Timeout Rate & Lock Wait Rate",
            _line("lock_timeout_rate_per_s", "lock timeouts/s"),
            _line("lock_wait_rate_per_second", "lock wait rate/s"),
            _line("lock_wait_count_total", "lock waits delta/s", rate=True),
        ),
    ),
    "Memory & Buffer Pool": (
        _chart_panel("Memory Usage (KB)", _line("memory_usage_KB_", "memory")),
        _chart_panel(
            "Page Life Expectancy (s)", _MIN_PAGE_LIFE_LINE, scale=PAGE_LIFE_SCALE
        ),
        _chart_panel(
            "Buffer Pool Usage per Database (KB)",
            _line("buffer_pool_usage_kb", "{db_name}"),
        ),
        _chart_panel(
            "Memory Grants Pending & Buffer Cache Hit %",
            _line("memory_grants_pending_count", "grants pending"),
            _line("page_buffer_cache_hit_ratio_percent", "cache hit %"),
        ),
        _chart_panel(
            "Free List Stalls & Page Lookup Rate",
            _line(
                "page_buffer_cache_free_list_stalls_rate_per_s", "free list stalls/s"
            ),
            _line("page_lookup_rate_per_s", "page lookups/s"),
        ),
    ),
    "I/O & Latency": (
        _chart_panel(
            "Database I/O Rate (bytes/s) by File",
            _line("database_io_bytes_total", _FILE_LEGEND, rate=True),
        ),
        _chart_panel(
            "Database Latency Rate (s/s) by File",
            _line("database_latency_seconds_total", _FILE_LEGEND, rate=True),
        ),
        _chart_panel(
            "Database Operations Rate by File",
            _line("database_operations_total", _FILE_LEGEND, rate=True),
        ),
        _chart_panel(
            "Resource Pool Disk: Ops/s & Throttling",
            _line("resource_pool_disk_operations_per_second", "ops/s {direction}"),
            _line(
                "resource_pool_disk_throttled_read_rate_per_second", "throttled reads/s"
            ),
            _line(
                "resource_pool_disk_throttled_write_rate_per_second",
                "throttled writes/s",
            ),
        ),
    ),
    "Wait Statistics": (
        _chart_panel(
            "Top 10 Wait Types - Total Wait Time (ms)",
            _line("wait_stats_wait_time_ms", "{wait_type}", top=10),
        ),
        _chart_panel(
            "Top 10 Wait Types - Avg Wait (ms)",
            _line("wait_stats_avg_wait_ms", "{wait_type}", top=10),
        ),
        _chart_panel(
            "Top 10 Wait Types - Waiting Tasks",
            _line("wait_stats_waiting_tasks_count", "{wait_type}", top=10),
        ),
        _chart_panel(
            "OS Wait Duration Rate by Category (s/s)",
            _line(
                "os_wait_duration_seconds_total",
                "{wait_category} / {wait_type}",
                rate=True,
                top=10,
            ),
        ),
    ),
    "Query Performance": (
        _chart_panel(
            "Top 10 Queries - Avg Elapsed Time (µs)",
            _line("query_avg_elapsed_time_us", _QUERY_LEGEND, top=10),
        ),
        _chart_panel(
            "Top 10 Queries - Avg CPU Time (µs)",
            _line("query_avg_cpu_time_us", _QUERY_LEGEND, top=10),
        ),
        _chart_panel(
            "Top 10 Queries - Avg Logical Reads",
            _line("query_avg_logical_reads", _QUERY_LEGEND, top=10),
        ),
        _chart_panel(
            "Top 10 Queries - Execution Count",
            _line("query_execution_count", _QUERY_LEGEND, top=10),
        ),
    ),
    "Transactions & TempDB": (
        _chart_panel(
            "Transaction Delay (ms)",
            _line("transaction_delay_milliseconds", "tx delay"),
        ),
        _chart_panel(
            "Transaction Mirror Write Rate (/s)",
            _line("transaction_mirror_write_rate_per_s", "mirror writes/s"),
        ),
        _chart_panel(
            "TempDB Space (KB) by State",
            _line("database_tempdb_space_KB_", "{tempdb_state}"),
        ),
        _chart_panel(
            "TempDB Version Store Size (KB)",
            _line("database_tempdb_version_store_size_KB_", "version store"),
        ),
        _chart_panel(
            "Batch Compilations & Recompilations (/s)",
            _line("batch_sql_compilation_rate_per_second", "compilations/s"),
            _line("batch_sql_recompilation_rate_per_second", "recompilations/s"),
        ),
        _chart_panel(
            "Database Execution Errors", _line("database_execution_errors", "errors")
        ),
    ),
    "Index, Scans & Replica": (
        _chart_panel(
            "Index Search Rate & Full Scan Rate (/s)",
            _line("index_search_rate_per_s", "index searches/s"),
            _line("database_full_scan_rate_per_second", "full scans/s"),
        ),
        _chart_panel(
            "Missing Index Impact (top 10)",
            _line("index_missing_avg_user_impact", _TABLE_LEGEND, top=10),
        ),
        _chart_panel(
            "Missing Index User Seeks (top 10)",
            _line("index_missing_user_seeks", _TABLE_LEGEND, top=10),
        ),
        _chart_panel(
            "Backup/Restore Rate & Replica Data Rate",
            _line("database_backup_or_restore_rate_per_s", "backups/s"),
            _line(
                "replica_data_rate_bytes_per_second",
                "replica {replica_direction} (B/s)",
            ),
        ),
        _chart_panel(
            "Table Count by State",
            _line("table_count", "{table_state} / {table_status}"),
        ),
    ),
}
