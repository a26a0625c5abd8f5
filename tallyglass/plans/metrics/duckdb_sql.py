"""DuckDB reference queries for the metric jobs, using their default options."""

from tallyglass.plans.duckdb_sql import NOW, SNAPSHOT_KEY, rank_sql
from tallyglass.plans.telemetry import duckdb_sql as telemetry

_LAST_HOUR = f"BETWEEN {NOW} - INTERVAL 1 HOUR AND {NOW}"
_SERIES = "instance, metric, entries, labels"

USABLE_SAMPLES = """(
    SELECT instance, metric, ts, value, list_sort(map_entries(s.labels)) AS entries,
           array_to_string([e.key || '=' || e.value FOR e IN entries], ',') AS labels
    FROM metric_samples s WHERE NOT isnan(value))"""

_POINTS = (
    f"(SELECT {_SERIES}, ts, max(value) AS value FROM {USABLE_SAMPLES} GROUP BY ALL)"
)

_ALIGNED = f"""(
    SELECT {_SERIES}, step_ts, max(ts) AS sample_ts, arg_max(value, ts) AS value
    FROM {_POINTS}
    JOIN generate_series({NOW} - INTERVAL 1 HOUR, {NOW}, INTERVAL 30 SECOND) steps(step_ts)
      ON ts <= step_ts AND ts > step_ts - INTERVAL 5 MINUTE
    GROUP BY ALL)"""


def _label_sql(name: str) -> str:
    return f"map_from_entries(entries)['{name}']"


def _metric_rows_sql(report: str, family: str, *value_columns: str) -> str:
    metric_names = [f"sqlserver.{family}.{column}" for column in value_columns]
    values = ", ".join(f'"{column}"' for column in value_columns)
    return f"(SELECT *, unnest({metric_names}) AS metric, unnest([{values}]) AS value FROM ({report}))"


_QUERY_FIGURES = (
    "avg_elapsed_time_us",
    "avg_cpu_time_us",
    "avg_logical_reads",
    "execution_count",
)
_WAIT_FIGURES = ("wait_time_ms", "waiting_tasks_count", "avg_wait_ms")
_INDEX_FIGURES = ("avg_user_impact", "user_seeks")

COLLECT_QUERY_METRICS = f"""
SELECT {SNAPSHOT_KEY}, query_id, metric, db_name, query_text, value
FROM {_metric_rows_sql(telemetry.STATEMENT_METRICS, "query", *_QUERY_FIGURES)}
"""

COLLECT_SESSION_METRICS = f"""
SELECT {SNAPSHOT_KEY}, metric, status, value
FROM {_metric_rows_sql(telemetry.SESSIONS_BY_STATUS, "sessions", "count")}
UNION ALL
SELECT {SNAPSHOT_KEY}, metric, NULL, value
FROM {_metric_rows_sql(telemetry.SESSION_TOTALS, "sessions", "blocked_requests", "open_transactions")}
"""

COLLECT_WAIT_METRICS = f"""
SELECT {SNAPSHOT_KEY}, wait_type, metric, value
FROM {_metric_rows_sql(telemetry.WAIT_METRICS, "wait_stats", *_WAIT_FIGURES)}
"""

COLLECT_BUFFER_METRICS = f"""
SELECT {SNAPSHOT_KEY}, database_id, metric, db_name, value
FROM {_metric_rows_sql(telemetry.BUFFER_POOL_USAGE, "buffer_pool", "usage_kb")}
"""

COLLECT_INDEX_METRICS = f"""
SELECT {SNAPSHOT_KEY}, rank, metric, index_handle, db_name, table_name, value
FROM {_metric_rows_sql(telemetry.MISSING_INDEX_IMPACT, "index.missing", *_INDEX_FIGURES)}
"""

COLLECTOR_EXPORT = f"""
WITH collected AS (
    ({COLLECT_QUERY_METRICS}) UNION ALL BY NAME ({COLLECT_SESSION_METRICS})
    UNION ALL BY NAME ({COLLECT_WAIT_METRICS}) UNION ALL BY NAME ({COLLECT_BUFFER_METRICS})
    UNION ALL BY NAME ({COLLECT_INDEX_METRICS})),
merged AS (
    SELECT instance, metric, labels, ts, value FROM metric_samples
    UNION ALL
    SELECT instance, metric,
           map(['db_name', 'query_text', 'status', 'wait_type', 'table_name'],
               [db_name, query_text, status, wait_type, table_name]), snapshot_ts, value
    FROM collected),
points AS (
    SELECT instance, replace(metric, '.', '_') AS metric, ts, max(value) AS value,
           list_sort([e FOR e IN map_entries(labels)
                      IF e.value IS NOT NULL AND e.key NOT IN ('host_name', 'env')]) AS entries
    FROM merged WHERE NOT isnan(value) GROUP BY ALL)
SELECT instance, metric, count(DISTINCT entries) AS series_count, count(*) AS point_count,
       min(ts) AS first_ts, max(ts) AS last_ts, sum(value) AS value_sum
FROM points GROUP BY ALL
"""

ALIGNED_SERIES = f"SELECT * EXCLUDE (entries) FROM {_ALIGNED}"

AGGREGATE_SERIES = f"""
SELECT metric, step_ts, if(contains(metric, 'page_life'), min(value), sum(value)) AS value,
       count(*) AS series_count
FROM {_ALIGNED}
WHERE metric IN ('sqlserver_sessions_count', 'sqlserver_page_life_expectancy_seconds')
   OR metric = 'sqlserver_database_count' AND {_label_sql("database_status")} = 'online'
GROUP BY metric, step_ts
"""

COUNTER_RATE = f"""
WITH windowed AS (
    SELECT *, to_timestamp((floor(epoch_us(ts) / 3e7) + unnest([1, 2])) * 30) AS step_ts
    FROM {_POINTS} WHERE ends_with(metric, '_total')),
paired AS (
    SELECT *, lag(value) OVER (PARTITION BY {_SERIES}, step_ts ORDER BY ts) AS earlier
    FROM windowed)
SELECT instance, metric, labels, step_ts,
       sum(if(value < earlier, value, value - earlier))
           / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) AS rate,
       count(*)::INT AS sample_count
FROM paired GROUP BY {_SERIES}, step_ts HAVING count(*) > 1
"""

TOPK_SERIES = f"""
SELECT step_ts, {rank_sql("value DESC, instance, labels", "step_ts")}, instance, labels, value
FROM {_ALIGNED} WHERE metric = 'sqlserver_query_avg_elapsed_time_us' QUALIFY rank <= 10
"""

TOPK_RATES = f"""
SELECT step_ts, {rank_sql("round(rate, 6) DESC, instance, labels", "step_ts")},
       instance, labels, rate
FROM ({COUNTER_RATE})
WHERE metric = 'sqlserver_os_wait_duration_seconds_total' AND step_ts {_LAST_HOUR}
QUALIFY rank <= 10
"""

SERIES_LEGEND = f"""
SELECT instance, metric, labels,
       CASE metric
           WHEN 'sqlserver_query_avg_elapsed_time_us'
               THEN concat('[', {_label_sql("db_name")}, '] ', {_label_sql("query_text")})
           WHEN 'sqlserver_os_wait_duration_seconds_total'
               THEN concat({_label_sql("wait_category")}, ' / ', {_label_sql("wait_type")})
           WHEN 'sqlserver_sessions_count' THEN coalesce({_label_sql("status")}, '')
           ELSE metric END AS legend,
       arg_max(value, ts) AS last_value, max(value) AS max_value
FROM {_POINTS} WHERE ts {_LAST_HOUR} GROUP BY {_SERIES}
"""

DASHBOARD_STAT_PANELS = f"""
WITH latest AS (
    SELECT {_SERIES}, max(ts) AS ts, arg_max(value, ts) AS value
    FROM {_POINTS} WHERE ts {_LAST_HOUR} GROUP BY ALL),
gauges AS (
    SELECT instance, metric, if(contains(metric, 'page_life'), min(value), max(value)) AS value,
           max(ts) AS last_ts
    FROM latest GROUP BY instance, metric)
SELECT instance, metric, value,
       CASE WHEN value >= high THEN top WHEN value >= middle THEN 'yellow' ELSE base END AS colour,
       last_ts
FROM gauges JOIN (VALUES ('sqlserver_processes_blocked', 'green', 1, 5, 'red'),
                         ('sqlserver_sessions_open_transactions', 'green', 10, 50, 'red'),
                         ('sqlserver_deadlock_rate_per_s', 'green', NULL, 0.1, 'red'),
                         ('sqlserver_memory_grants_pending_count', 'green', NULL, 1, 'red'),
                         ('sqlserver_page_life_expectancy_seconds', 'red', 300, 600, 'green'))
    scales(metric, base, middle, high, top) USING (metric)
"""

_CHECKED_POINTS = f"""(
    SELECT *, sign * value > sign * threshold AS broken
    FROM {_POINTS}
    JOIN (VALUES ('cache_hit', 'sqlserver_page_buffer_cache_hit_ratio_percent', 9e1, -1),
                 ('page_life', 'sqlserver_page_life_expectancy_seconds', 300, -1),
                 ('lock_waits', 'sqlserver_lock_wait_rate_per_second', 100, 1),
                 ('slow_query', 'sqlserver_query_avg_elapsed_time_us', 1000000, 1))
        rules(rule, metric, threshold, sign) USING (metric))"""

METRIC_ALERTS = f"""
SELECT instance, metric, labels, ts, rule, threshold, value FROM {_CHECKED_POINTS} WHERE broken
"""

ALERT_EPISODES = f"""
SELECT instance, metric, labels, rule, min(ts) AS started_at, resolved_at, count(*) AS breaches,
       sign * max(sign * value) AS worst_value
FROM (SELECT *, min(if(broken, NULL, ts)) OVER (PARTITION BY {_SERIES}, rule ORDER BY ts DESC)
                    AS resolved_at
      FROM {_CHECKED_POINTS})
WHERE broken GROUP BY {_SERIES}, rule, sign, resolved_at
"""
