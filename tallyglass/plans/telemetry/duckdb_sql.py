"""DuckDB reference queries for the snapshot reports with their default options."""

from tallyglass.plans.duckdb_sql import SNAPSHOT_KEY, rank_sql, rounded_ratio_sql
from tallyglass.plans.telemetry.waits import (
    METRIC_EXCLUDED_WAIT_TYPES,
    SHARE_EXCLUDED_WAIT_TYPES,
)

_IN_DATABASE = f"{SNAPSHOT_KEY}, database_id"
_TABLE = "database_id, object_id"
_FULL_NAME = "schema_name || '.' || table_name AS full_name"
_BLOCKED_BY = """coalesce(list_sort(list_distinct(
    [task.blocking_session_id FOR task IN waiting_tasks])), []) AS blocked_by"""


def _distinct_rows_sql(table: str, engine: str | None = None) -> str:
    where = f" WHERE engine = '{engine}'" if engine else ""
    return f"(SELECT DISTINCT * FROM {table}{where})"


def _entries(relation: str, array_col: str, keep: str = SNAPSHOT_KEY) -> str:
    return f"(SELECT {keep}, unnest({array_col}, recursive := true) FROM {relation})"


def _decimal_ratio_sql(numerator: str, denominator: int | str) -> str:
    return f"TRY_CAST({rounded_ratio_sql(numerator, denominator, 2)} AS DECIMAL(22, 2))"


def _format_size_sql(size: str) -> str:
    units = enumerate(("bytes", "kB", "MB", "GB", "TB", "PB"))
    *smaller, largest = (
        (rounded_ratio_sql(size, 1024**power, 0), unit) for power, unit in units
    )
    cases = " ".join(
        f"WHEN abs({n}) < 10240 THEN {n} || ' {unit}'" for n, unit in smaller
    )
    return f"CASE {cases} ELSE {largest[0]} || ' {largest[1]}' END"


def _row_counts_sql(**reports: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {SNAPSHOT_KEY}, '{name}' AS report, count(*) AS row_count FROM ({sql}) GROUP BY ALL"
        for name, sql in reports.items()
    )


_SERVERS = _distinct_rows_sql("server_stats")
_WAITS = _entries(_SERVERS, "wait_stats")
_DATABASES = _entries(_SERVERS, "database_names")
_COUNTERS = f"""(
    SELECT *, lower(rtrim(counter_name, ' ')) AS counter, lower(rtrim(object_name, ' ')) AS object,
           lower(rtrim(instance_name, ' ')) AS counted
    FROM {_entries(_SERVERS, "perf_counters")})"""
_CACHED = f"""(
    SELECT *, total_elapsed_time // nullif(execution_count, 0) AS mean
    FROM {_distinct_rows_sql("statement_stats", "sqlserver")} WHERE query_text IS NOT NULL)"""
_PG_SESSIONS = _distinct_rows_sql("session_stats", "postgres")
_MS_SESSIONS = _distinct_rows_sql("session_stats", "sqlserver")
_PG_TABLES = _distinct_rows_sql("table_stats", "postgres")
_MS_TABLES = _distinct_rows_sql("table_stats", "sqlserver")
_NAMED_TABLE = f"{SNAPSHOT_KEY}, {_TABLE}, schema_name, table_name, is_user_table"
_SUGGESTIONS = _entries(_MS_TABLES, "missing_indexes", _NAMED_TABLE)
_WAIT_EDGES = f"""
    SELECT DISTINCT {SNAPSHOT_KEY}, session_id, blocking_session_id AS blocker
    FROM {_entries("session_stats", "waiting_tasks", f"{SNAPSHOT_KEY}, session_id")}
    WHERE blocker > 0 AND blocker <> session_id"""

TOP_STATEMENTS = f"""
SELECT {SNAPSHOT_KEY}, {rank_sql("total_exec_time DESC NULLS FIRST, query_id")}, query_id,
       execution_count AS calls,
       TRY_CAST(total_exec_time::VARCHAR AS DECIMAL(22, 2)) AS total_ms,
       TRY_CAST(mean_exec_time::VARCHAR AS DECIMAL(22, 2)) AS avg_ms,
       TRY_CAST(stddev_exec_time::VARCHAR AS DECIMAL(22, 2)) AS stddev_ms, row_count,
       {_decimal_ratio_sql("100 * shared_blks_hit::HUGEINT", "shared_blks_hit::HUGEINT + shared_blks_read")}
           AS cache_hit_pct,
       left(query_text, 100) AS query_text
FROM {_distinct_rows_sql("statement_stats", "postgres")} QUALIFY rank <= 20
"""

SLOWEST_BY_TOTAL = f"""
SELECT {SNAPSHOT_KEY}, scope,
       {rank_sql("total_elapsed_time DESC NULLS LAST, query_id", f"{SNAPSHOT_KEY}, scope")}, query_id,
       left(query_text, width) AS query_text, execution_count,
       {_decimal_ratio_sql("total_elapsed_time", 1000000)} AS total_sec, {_decimal_ratio_sql("mean", 1000)} AS avg_ms,
       {_decimal_ratio_sql("max_elapsed_time", 1000)} AS max_ms, last_execution_time
FROM {_CACHED}, (VALUES ('all', 10, 200), ('last_hour', 3, 100)) scopes(scope, places, width)
WHERE scope = 'all' OR last_execution_time > snapshot_ts - INTERVAL 1 HOUR
QUALIFY rank <= places
"""

SLOWEST_BY_MEAN = f"""
SELECT {SNAPSHOT_KEY}, {rank_sql("mean DESC NULLS LAST, query_id")}, query_id,
       left(query_text, 200) AS query_text, execution_count, {_decimal_ratio_sql("mean", 1000)} AS avg_ms,
       {_decimal_ratio_sql("max_elapsed_time", 1000)} AS max_ms, last_execution_time
FROM {_CACHED} WHERE execution_count > 5 QUALIFY rank <= 10
"""

HEAVIEST_IO = f"""
SELECT {SNAPSHOT_KEY}, {rank_sql("total_logical_reads DESC NULLS LAST, query_id")}, query_id,
       left(query_text, 200) AS query_text, execution_count,
       total_logical_reads // nullif(execution_count, 0) AS avg_logical_reads,
       total_physical_reads // nullif(execution_count, 0) AS avg_physical_reads,
       total_logical_writes // nullif(execution_count, 0) AS avg_logical_writes
FROM {_CACHED} QUALIFY rank <= 10
"""

STATEMENT_METRICS = f"""
WITH slowest AS (
    SELECT *, statement_start_offset AS head, statement_end_offset AS tail,
           {rank_sql("mean DESC NULLS LAST, query_id")}
    FROM {_CACHED} WHERE execution_count > 0 QUALIFY rank <= 20),
letters AS (
    SELECT *, 1 + (unicode(letter) > 65535)::INT AS units,
           sum(units) OVER (PARTITION BY {SNAPSHOT_KEY}, query_id ORDER BY place) AS units_so_far
    FROM (SELECT {SNAPSHOT_KEY}, query_id, head, tail, unnest(spelled) AS letter,
                 unnest(range(len(spelled))) AS place
          FROM (SELECT *, regexp_extract_all(query_text, '(?s).') AS spelled FROM slowest))),
cuts AS (
    SELECT {SNAPSHOT_KEY}, query_id, string_agg(letter, '' ORDER BY place) AS cut FROM letters
    WHERE units_so_far > head // 2 AND (tail = -1 OR units_so_far - units <= tail // 2)
    GROUP BY ALL)
SELECT {SNAPSHOT_KEY}, query_id,
       CASE WHEN head >= 0 AND (tail = -1 OR tail >= head)
            THEN left(regexp_replace(ltrim(coalesce(cut, ''), ' '), '[\\r\\n]', ' ', 'g'), 100)
       END AS query_text,
       mean AS avg_elapsed_time_us, total_worker_time // execution_count AS avg_cpu_time_us,
       total_logical_reads // execution_count AS avg_logical_reads, execution_count, rank,
       coalesce(name, 'unknown') AS db_name
FROM slowest LEFT JOIN cuts USING ({SNAPSHOT_KEY}, query_id)
LEFT JOIN {_DATABASES} USING ({_IN_DATABASE})
"""

SCANNING_PLANS = f"""
SELECT {SNAPSHOT_KEY}, {rank_sql("total_elapsed_time DESC NULLS LAST, plan_handle, query_id")},
       plan_handle, query_id, usecounts AS exec_count, {_decimal_ratio_sql("size_in_bytes", 1024)} AS size_kb,
       total_elapsed_time / 1e6 AS total_sec, left(plans.query_text, 500) AS query_text
FROM {_entries(_SERVERS, "cached_plans")} plans
LEFT JOIN {_distinct_rows_sql("statement_stats")} USING ({SNAPSHOT_KEY}, plan_handle)
WHERE plans.query_text IS NOT NULL AND regexp_matches(lower(query_plan), '(table|index)scan')
"""

STATEMENT_INTERVAL_LOAD = f"""
WITH readings AS (
    SELECT *, if(engine = 'postgres', total_exec_time, total_elapsed_time / 1000) AS spent
    FROM {_distinct_rows_sql("statement_stats")}),
paired AS (
    SELECT *, lag(snapshot_ts) OVER history AS previous_ts, lag(spent) OVER history AS spent_before,
           lag(execution_count) OVER history AS count_before
    FROM readings WINDOW history AS (PARTITION BY instance, query_id ORDER BY snapshot_ts))
SELECT {SNAPSHOT_KEY}, query_id, previous_ts,
       (execution_count < count_before OR spent < spent_before) IS TRUE AS was_reset,
       if(was_reset, execution_count, execution_count - count_before) AS calls,
       if(was_reset, spent, spent - spent_before) AS elapsed_ms,
       elapsed_ms / nullif(calls, 0) AS avg_ms,
       calls / ((epoch_us(snapshot_ts) - epoch_us(previous_ts)) / 6e7) AS calls_per_minute
FROM paired WHERE previous_ts IS NOT NULL
"""

ACTIVE_SESSIONS = f"""
SELECT {SNAPSHOT_KEY}, session_id, {rank_sql("last_request_start_time NULLS LAST, session_id")},
       login_name, {_BLOCKED_BY}, wait_event_type, wait_event, status,
       left(query_text, 80) AS query_text,
       (epoch_us(snapshot_ts) - epoch_us(last_request_start_time)) // 1000 AS duration_ms
FROM {_PG_SESSIONS} WHERE NOT is_observer AND status <> 'idle'
"""

CONNECTION_COUNTS = f"""
SELECT {SNAPSHOT_KEY}, database_name, login_name, status, count(*) AS connections
FROM {_PG_SESSIONS} GROUP BY ALL
"""

USER_SESSIONS = f"""
SELECT {SNAPSHOT_KEY}, session_id, {rank_sql("cpu_time DESC NULLS LAST, session_id")}, login_name,
       host_name, program_name, status, cpu_time, memory_usage, last_request_start_time,
       last_request_end_time
FROM {_MS_SESSIONS} WHERE is_user_process
"""

SESSIONS_BY_STATUS = f"""
SELECT {SNAPSHOT_KEY}, status, count(*) AS count FROM {_MS_SESSIONS} WHERE is_user_process GROUP BY ALL
"""

SESSION_TOTALS = f"""
SELECT {SNAPSHOT_KEY}, count(*) FILTER (is_user_process) AS user_connections,
       count(*) FILTER (is_user_process AND open_transaction_count > 0) AS open_transactions,
       count(*) FILTER (request.blocking_session_id > 0) AS blocked_requests,
       sum(len(s.waiting_tasks))::BIGINT AS waiting_tasks,
       sum(len([t FOR t IN s.waiting_tasks IF t.wait_type ILIKE 'lck%']))::BIGINT AS lock_waits
FROM {_MS_SESSIONS} s GROUP BY ALL
"""

RUNNING_REQUESTS = f"""
SELECT {SNAPSHOT_KEY}, session_id, {rank_sql("request.total_elapsed_time DESC NULLS LAST, session_id")},
       request.status, request.command, request.cpu_time,
       request.total_elapsed_time / 1000 AS elapsed_sec, request.wait_type, request.wait_time,
       request.blocking_session_id, left(query_text, 500) AS query_text
FROM {_MS_SESSIONS} WHERE NOT is_observer AND request IS NOT NULL AND query_text IS NOT NULL
"""

LOCK_WAITERS = f"""
SELECT {SNAPSHOT_KEY}, session_id, held.lock_owner_address, held.request_mode,
       held.request_status = 'GRANT' AS granted, {_BLOCKED_BY}, left(query_text, 60) AS query_text
FROM (SELECT *, unnest(if(len(lock_requests) > 0, lock_requests, [NULL])) AS held
      FROM {_PG_SESSIONS} WHERE wait_event_type = 'Lock')
"""

BLOCKED_SESSIONS = f"""
SELECT {SNAPSHOT_KEY}, session_id AS blocked_session, blocking_session_id AS blocking_session,
       resource_type, resource_description, request_mode, request_status
FROM {_entries(_MS_SESSIONS, "lock_requests", f"{SNAPSHOT_KEY}, session_id")}
JOIN {_entries(_MS_SESSIONS, "waiting_tasks")} USING ({SNAPSHOT_KEY})
WHERE resource_address = lock_owner_address AND blocking_session_id IS NOT NULL
"""

BLOCKING_CHAINS = f"""
WITH RECURSIVE edges AS ({_WAIT_EDGES}),
waiters AS (
    SELECT {SNAPSHOT_KEY}, session_id, count(*)::INT AS direct_blockers FROM edges GROUP BY ALL),
sizes AS (SELECT {SNAPSHOT_KEY}, count(*) AS longest FROM waiters GROUP BY ALL),
walks({SNAPSHOT_KEY}, session_id, root, depth) AS (
    SELECT {SNAPSHOT_KEY}, session_id, blocker, 1 FROM edges
    ANTI JOIN (SELECT {SNAPSHOT_KEY}, session_id AS blocker FROM waiters) USING ({SNAPSHOT_KEY}, blocker)
    UNION
    SELECT {SNAPSHOT_KEY}, edges.session_id, root, depth + 1
    FROM walks JOIN edges USING ({SNAPSHOT_KEY}) JOIN sizes USING ({SNAPSHOT_KEY})
    WHERE edges.blocker = walks.session_id AND depth < longest)
SELECT {SNAPSHOT_KEY}, session_id, direct_blockers, root AS root_session_id, depth
FROM waiters LEFT JOIN walks USING ({SNAPSHOT_KEY}, session_id)
QUALIFY row_number() OVER (PARTITION BY {SNAPSHOT_KEY}, session_id ORDER BY depth, root) = 1
"""

_WITH_REACH = f"""
WITH RECURSIVE edges AS ({_WAIT_EDGES}),
reach({SNAPSHOT_KEY}, origin, reached) AS (
    FROM edges
    UNION
    SELECT {SNAPSHOT_KEY}, origin, blocker FROM reach JOIN edges USING ({SNAPSHOT_KEY})
    WHERE session_id = reached)"""

HEAD_BLOCKERS = f"""{_WITH_REACH},
heads AS (
    SELECT {SNAPSHOT_KEY}, blocker AS session_id, count(*) AS direct_waiters FROM edges GROUP BY ALL),
held AS (
    SELECT {SNAPSHOT_KEY}, reached AS session_id, count(*) AS sessions_blocked FROM reach GROUP BY ALL)
SELECT heads.*, sessions_blocked, login_name, program_name, status, query_text
FROM heads ANTI JOIN edges USING ({SNAPSHOT_KEY}, session_id) JOIN held USING ({SNAPSHOT_KEY}, session_id)
LEFT JOIN {_distinct_rows_sql("session_stats")} USING ({SNAPSHOT_KEY}, session_id)
"""

DEADLOCK_CYCLES = f"""{_WITH_REACH},
deadlocks AS (
    SELECT {SNAPSHOT_KEY}, origin AS first_session_id, list(reached ORDER BY reached) AS members
    FROM (FROM reach INTERSECT SELECT {SNAPSHOT_KEY}, reached, origin FROM reach)
    GROUP BY {SNAPSHOT_KEY}, origin HAVING origin = min(reached))
SELECT {SNAPSHOT_KEY}, first_session_id, members, len(members)::INT AS member_count,
       count(*) FILTER (NOT list_contains(members, origin))::INT AS stuck_behind
FROM deadlocks JOIN reach USING ({SNAPSHOT_KEY}) WHERE reached = first_session_id
GROUP BY {SNAPSHOT_KEY}, first_session_id, members
"""

SERVER_HEALTH = f"""
WITH picked AS (
    SELECT {SNAPSHOT_KEY},
           first(cntr_value ORDER BY counter, counted NULLS FIRST, cntr_value NULLS FIRST)
               FILTER (contains(counter, 'cpu') AND cntr_type = 65792) AS cpu_counter,
           first(cntr_value ORDER BY counted NULLS FIRST, cntr_value NULLS FIRST)
               FILTER (counter = 'batch requests/sec') AS batch_requests,
           first(cntr_value ORDER BY cntr_value NULLS FIRST)
               FILTER (counter = 'number of deadlocks/sec' AND counted = '_total') AS deadlocks
    FROM {_SERVERS} LEFT JOIN {_COUNTERS} USING ({SNAPSHOT_KEY}) GROUP BY ALL)
SELECT {SNAPSHOT_KEY}, coalesce(user_connections, 0) AS user_connections,
       coalesce(open_transactions, 0) AS open_transactions,
       coalesce(blocked_requests, 0) AS blocked_requests,
       coalesce(waiting_tasks, 0) AS waiting_tasks, coalesce(lock_waits, 0) AS lock_waits,
       cpu_counter, batch_requests, deadlocks
FROM ({SESSION_TOTALS}) FULL JOIN picked USING ({SNAPSHOT_KEY})
"""

SERVER_COUNTERS = f"""
SELECT {SNAPSHOT_KEY}, label, rtrim(object_name, ' ') AS object_name,
       rtrim(counter_name, ' ') AS counter_name, rtrim(instance_name, ' ') AS instance_name,
       cntr_value AS value
FROM {_COUNTERS}, (VALUES ('CPU Usage %'), ('Batch Requests/sec'), ('Page Life Expectancy'),
                          ('Buffer Cache Hit Ratio')) labels(label)
WHERE if(label = 'CPU Usage %', contains(counter, 'cpu') AND cntr_type = 65792,
         counter = lower(label))
"""

BUFFER_HIT_RATIO = f"""
SELECT {SNAPSHOT_KEY}, rtrim(hits.object_name, ' ') AS object_name,
       1e2 * hits.cntr_value / nullif(base.cntr_value, 0) AS hit_ratio
FROM {_COUNTERS} hits JOIN {_COUNTERS} base USING ({SNAPSHOT_KEY}, object)
WHERE hits.counter = 'buffer cache hit ratio' AND base.counter = 'buffer cache hit ratio base'
  AND contains(object, 'buffer manager')
"""

BUFFER_POOL_USAGE = f"""
SELECT {_IN_DATABASE}, 8 * count(*) AS usage_kb, coalesce(name, 'ResourceDB') AS db_name
FROM {_entries(_SERVERS, "buffer_pages")} LEFT JOIN {_DATABASES} USING ({_IN_DATABASE})
GROUP BY ALL
"""

_BY_WAIT_TIME = rank_sql("wait_time_ms DESC NULLS LAST, wait_type")

TOP_WAITS = f"""
SELECT {SNAPSHOT_KEY}, {_BY_WAIT_TIME}, wait_type, wait_time_ms / 1000 AS wait_time_sec,
       waiting_tasks_count, wait_time_ms // waiting_tasks_count AS avg_wait_ms
FROM {_WAITS}
WHERE waiting_tasks_count > 0 AND NOT regexp_matches(upper(wait_type), '^(SLEEP|CLR|XE|BROKER)')
QUALIFY rank <= 20
"""

WAIT_SHARE = f"""
SELECT {SNAPSHOT_KEY}, {_BY_WAIT_TIME}, wait_type, wait_time_ms,
       1e2 * wait_time_ms / nullif(sum(wait_time_ms) OVER (PARTITION BY {SNAPSHOT_KEY}), 0) AS pct
FROM {_WAITS} WHERE upper(wait_type) NOT IN {SHARE_EXCLUDED_WAIT_TYPES}
QUALIFY rank <= 10
"""

WAIT_METRICS = f"""
SELECT *, {_BY_WAIT_TIME},
       if(waiting_tasks_count > 0, wait_time_ms // waiting_tasks_count, 0) AS avg_wait_ms
FROM {_WAITS} WHERE upper(wait_type) NOT IN {METRIC_EXCLUDED_WAIT_TYPES}
QUALIFY rank <= 20
"""

TABLE_SCAN_HEALTH = f"""
SELECT {SNAPSHOT_KEY}, {_TABLE}, {rank_sql(f"seq_tup_read DESC NULLS FIRST, {_TABLE}")}, {_FULL_NAME},
       seq_scan, seq_tup_read, idx_scan, idx_tup_fetch, n_live_tup AS live_rows,
       n_dead_tup AS dead_rows,
       {rounded_ratio_sql("100 * n_dead_tup::HUGEINT", "n_live_tup", 2)}::DECIMAL(24, 2) AS dead_pct,
       last_vacuum, last_autovacuum, last_analyze
FROM {_PG_TABLES}
"""

OVERALL_CACHE_HIT = f"""
SELECT {SNAPSHOT_KEY}, hits / nullif(hits + reads, 0) AS hit_ratio
FROM (SELECT {SNAPSHOT_KEY}, coalesce(sum(heap_blks_hit), 0) AS hits,
             coalesce(sum(heap_blks_read), 0) AS reads
      FROM {_PG_TABLES} GROUP BY ALL)
"""

TABLE_CACHE_HIT = f"""
SELECT {SNAPSHOT_KEY}, {_TABLE}, {rank_sql(f"heap_blks_read DESC, {_TABLE}")}, {_FULL_NAME},
       heap_blks_read, heap_blks_hit,
       {_decimal_ratio_sql("100 * heap_blks_hit::HUGEINT", "heap_blks_hit::HUGEINT + heap_blks_read")}
           AS cache_hit_pct,
       hit_ratio AS server_hit_ratio
FROM {_PG_TABLES} JOIN ({OVERALL_CACHE_HIT}) USING ({SNAPSHOT_KEY})
WHERE heap_blks_hit::HUGEINT + heap_blks_read > 0
"""

TABLE_SIZES = f"""
SELECT {SNAPSHOT_KEY}, {_TABLE}, {rank_sql(f"total_bytes DESC NULLS FIRST, {_TABLE}")}, {_FULL_NAME},
       {_format_size_sql("total_bytes")} AS total_size, {_format_size_sql("table_bytes")} AS table_size,
       {_format_size_sql("total_bytes::HUGEINT - table_bytes")} AS index_size, n_live_tup AS live_rows
FROM {_PG_TABLES}
"""

UNSCANNED_INDEXES = f"""
SELECT {SNAPSHOT_KEY}, {_TABLE}, index_id,
       {rank_sql(f"index_bytes DESC NULLS FIRST, {_TABLE}, index_id")}, {_FULL_NAME},
       name AS index_name, {_format_size_sql("index_bytes")} AS index_size
FROM {_entries(_PG_TABLES, "index_list", _NAMED_TABLE)}
WHERE idx_scan = 0 AND NOT contains(name, 'pkey')
"""

UNUSED_INDEXES = f"""
SELECT {SNAPSHOT_KEY}, {_TABLE}, index_id,
       {rank_sql("user_updates DESC NULLS LAST, object_id, index_id", _IN_DATABASE)}, table_name,
       name AS index_name, type_desc, user_seeks, user_scans, user_lookups, user_updates
FROM {_entries(_MS_TABLES, "index_list", _NAMED_TABLE)}
LEFT JOIN {_entries(_MS_TABLES, "index_usage", f"{SNAPSHOT_KEY}, {_TABLE}")}
    USING ({SNAPSHOT_KEY}, {_TABLE}, index_id)
WHERE is_user_table AND lower(type_desc) <> 'heap'
  AND (user_seeks <> 0 OR user_scans <> 0 OR user_lookups <> 0) IS NOT TRUE
"""

FRAGMENTED_INDEXES = f"""
SELECT {SNAPSHOT_KEY}, {_TABLE}, index_id,
       {rank_sql("avg_fragmentation_in_percent DESC, object_id, index_id", _IN_DATABASE)},
       table_name, name AS index_name, type_desc, avg_fragmentation_in_percent, page_count
FROM {_entries(_MS_TABLES, "index_list", _NAMED_TABLE)}
WHERE avg_fragmentation_in_percent > 10 AND page_count > 1000
"""

MISSING_INDEX_ADVICE = f"""
SELECT {SNAPSHOT_KEY}, {_TABLE}, index_handle,
       {rank_sql("improvement DESC NULLS LAST, object_id, index_handle", _IN_DATABASE)}, improvement,
       'CREATE INDEX IX_' || table_name || '_' || column_part AS index_name,
       replace(index_name[14:], ']', '') AS clean_name, equality_columns, inequality_columns,
       included_columns, user_seeks, user_scans, avg_total_user_cost, avg_user_impact
FROM (SELECT *, avg_total_user_cost * avg_user_impact * (user_seeks::HUGEINT + user_scans)
                    AS improvement,
             coalesce(equality_columns, '').replace(', ', '_').replace('[', '') AS column_part
      FROM {_SUGGESTIONS})
"""

MISSING_INDEX_IMPACT = f"""
SELECT {SNAPSHOT_KEY}, {rank_sql(f"s.avg_user_impact DESC, {_TABLE}, index_handle")}, index_handle,
       coalesce(name, 'unknown') AS db_name, coalesce(table_name, 'unknown') AS table_name,
       TRY_CAST(trunc(s.avg_user_impact) AS BIGINT) AS avg_user_impact, user_seeks
FROM {_SUGGESTIONS} s LEFT JOIN {_DATABASES} USING ({_IN_DATABASE})
WHERE s.avg_user_impact > 0 QUALIFY rank <= 10
"""

_LATEST_TABLES = f"""(
    FROM {_MS_TABLES} t
    WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM table_stats WHERE instance = t.instance))"""

INDEX_RECOMMENDATIONS = f"""
WITH defined AS (
    SELECT *, replace(table_name, ']', ']]') AS quoted,
           '(' || nullif(concat_ws(', ', nullif(equality_columns, ''),
                                   nullif(inequality_columns, '')), '') || ')'
               || coalesce(' INCLUDE (' || nullif(included_columns, '') || ')', '') AS definition
    FROM {_entries(_LATEST_TABLES, "missing_indexes", _NAMED_TABLE)})
SELECT {_IN_DATABASE}, coalesce(name, 'unknown') AS db_name, schema_name, table_name,
       'CREATE NONCLUSTERED INDEX [IX_' || quoted || '_' || left(md5(definition), 8) || '] ON ['
           || replace(schema_name, ']', ']]') || '].[' || quoted || '] ' || definition AS statement,
       sum(avg_total_user_cost * avg_user_impact * (user_seeks::HUGEINT + user_scans))
           AS improvement,
       max(avg_user_impact) AS max_impact_pct
FROM defined LEFT JOIN {_DATABASES} USING ({_IN_DATABASE})
WHERE statement IS NOT NULL GROUP BY ALL
"""

POSTGRES_DIAGNOSTICS_RUN = _row_counts_sql(
    top_statements=TOP_STATEMENTS,
    table_scan_health=TABLE_SCAN_HEALTH,
    table_cache_hit=TABLE_CACHE_HIT,
    unscanned_indexes=UNSCANNED_INDEXES,
    active_sessions=ACTIVE_SESSIONS,
    table_sizes=TABLE_SIZES,
    connection_counts=CONNECTION_COUNTS,
)

SQLSERVER_DIAGNOSTICS_RUN = _row_counts_sql(
    slowest_by_total=SLOWEST_BY_TOTAL,
    slowest_by_mean=SLOWEST_BY_MEAN,
    heaviest_io=HEAVIEST_IO,
    scanning_plans=SCANNING_PLANS,
    server_counters=SERVER_COUNTERS,
    top_waits=TOP_WAITS,
    user_sessions=USER_SESSIONS,
    blocked_sessions=BLOCKED_SESSIONS,
    running_requests=RUNNING_REQUESTS,
    missing_index_advice=MISSING_INDEX_ADVICE,
    unused_indexes=UNUSED_INDEXES,
    fragmented_indexes=FRAGMENTED_INDEXES,
)
