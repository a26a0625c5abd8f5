"""DuckDB reference queries for the execution and trace reports, using their default options."""

_SAMPLES = "(SELECT DISTINCT * FROM query_samples)"
_SPANS = "(SELECT DISTINCT ON (trace_id, span_id) * FROM trace_spans)"
_COMMENT = r"'(?s)^[[:space:]]*/\*(.*?)\*/'"
_BARE = f"regexp_replace(sql_text, {_COMMENT}, '')"
_HOUR = "to_timestamp(floor(epoch_us(ts) / 36e8) * 3600)"

# RE2 has no lookbehind, so tokenize the text into identifiers, numbers and single characters.
_MASKED = rf"""(
    SELECT *, {_HOUR} AS hour_start, trim(regexp_replace(array_to_string(
        [if(token[1] BETWEEN '0' AND '9', '?', token) FOR token IN regexp_extract_all(
            regexp_replace({_BARE}, $$'([^']|'')*'$$, '?', 'g'),
            '(?s)[A-Za-z_$@][A-Za-z0-9_$@]*|[0-9]+(\.[0-9]+)?|.')], ''),
        '[[:space:]]+', ' ', 'g'), ' ') AS statement
    FROM {_SAMPLES} WHERE sql_text IS NOT NULL)"""


def _tag_sql(name: str) -> str:
    return f"split_part([p FOR p IN pairs IF starts_with(p, '{name}=')][-1], '''', 2)"


QUERY_TAGS = f"""
WITH commented AS (
    SELECT *, regexp_extract_all(regexp_extract(sql_text, {_COMMENT}, 1),
                                 $$[^[:space:],=']+='[^']*'$$) AS pairs
    FROM {_SAMPLES}),
identified AS (
    SELECT *, {_tag_sql("ddtag")} AS tag, string_split({_tag_sql("traceparent")}, '-') AS pieces,
           CASE WHEN {_tag_sql("ddtid")} IS NOT NULL AND {_tag_sql("ddsid")} IS NOT NULL
                THEN [{_tag_sql("ddtid")}, {_tag_sql("ddsid")}]
                WHEN len(pieces) = 4 THEN pieces[2:3] END AS ids
    FROM commented)
SELECT sample_id, {_tag_sql("dddbs")} AS db_service, {_tag_sql("ddps")} AS service,
       coalesce({_tag_sql("dde")}, if(starts_with(tag, 'env:'), tag[5:], NULL)) AS env,
       {_tag_sql("ddpv")} AS version, ids[1] AS trace_id, ids[2] AS span_id,
       regexp_replace({_BARE}, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS statement
FROM identified
"""

TRACE_CORRELATION = f"""
SELECT sample_id, t.trace_id, t.span_id, own.span_id IS NOT NULL AS matched, caller.service,
       caller.resource, caller.duration_ms AS app_ms, own.duration_ms AS span_ms,
       s.duration_ms AS db_ms, wait_type, wait_ms
FROM {_SAMPLES} s JOIN ({QUERY_TAGS}) t USING (sample_id)
LEFT JOIN {_SPANS} own ON own.trace_id = t.trace_id AND own.span_id = t.span_id
LEFT JOIN {_SPANS} caller ON caller.trace_id = own.trace_id AND caller.span_id = own.parent_span_id
"""

SERVICE_CALL_PATHS = f"""
WITH RECURSIVE spans AS {_SPANS},
paths(trace_id, span_id, duration_ms, call_path, rooted) AS (
    SELECT trace_id, span_id, duration_ms, service, parent_span_id IS NULL FROM spans s
    WHERE NOT EXISTS (FROM spans p WHERE p.trace_id = s.trace_id AND p.span_id = s.parent_span_id)
    UNION ALL
    SELECT s.trace_id, s.span_id, s.duration_ms, call_path || '>' || s.service, rooted
    FROM paths p JOIN spans s ON s.trace_id = p.trace_id AND s.parent_span_id = p.span_id)
SELECT call_path, rooted, count(*) AS span_count, count(DISTINCT trace_id) AS trace_count,
       sum(duration_ms)::BIGINT AS total_ms
FROM paths GROUP BY ALL
"""

ENDPOINT_DATABASE_TIME = f"""
WITH RECURSIVE spans AS {_SPANS},
under(trace_id, span_id, service, resource) AS (
    SELECT trace_id, span_id, service, resource FROM spans WHERE parent_span_id IS NULL
    UNION ALL
    SELECT s.trace_id, s.span_id, u.service, u.resource
    FROM under u JOIN spans s ON s.trace_id = u.trace_id AND s.parent_span_id = u.span_id),
parts AS (
    SELECT service, resource, 1 AS request, duration_ms AS app_ms
    FROM spans WHERE parent_span_id IS NULL
    UNION ALL BY NAME
    SELECT under.service, under.resource, sample_id, duration_ms AS db_ms, wait_ms
    FROM {_SAMPLES} JOIN ({QUERY_TAGS}) USING (sample_id) LEFT JOIN under USING (trace_id, span_id))
SELECT service, resource, count(request) AS requests, sum(app_ms)::BIGINT AS app_ms,
       count(sample_id) AS db_calls, sum(db_ms)::BIGINT AS db_ms, sum(wait_ms)::BIGINT AS wait_ms,
       1e2 * sum(db_ms) / nullif(sum(app_ms), 0) AS db_pct
FROM parts GROUP BY ALL
"""

SERVER_STATEMENT_PROFILE = f"""
WITH waits AS (
    SELECT instance, statement, sum(waited) AS all_waiting,
           list(wait_type ORDER BY waited DESC, wait_type) AS kinds,
           list(waited ORDER BY waited DESC) AS times
    FROM (SELECT instance, statement, wait_type, sum(wait_ms) AS waited
          FROM {_MASKED} WHERE wait_type IS NOT NULL AND wait_ms > 0 GROUP BY ALL)
    GROUP BY ALL),
totals AS (
    SELECT instance, statement,
           (row_number() OVER (PARTITION BY instance
                               ORDER BY sum(duration_ms) DESC NULLS LAST, statement))::INT AS rank,
           count(*) AS calls, sum(duration_ms)::BIGINT AS total_ms, avg(duration_ms) AS avg_ms,
           sum(cpu_ms)::BIGINT AS cpu_ms, sum(logical_reads)::BIGINT AS logical_reads,
           sum(physical_reads)::BIGINT AS physical_reads,
           sum(rows_examined)::BIGINT AS rows_examined, sum(rows_returned)::BIGINT AS rows_returned,
           first(sample_id ORDER BY duration_ms DESC, sample_id) FILTER (duration_ms IS NOT NULL)
               AS slowest_sample_id
    FROM {_MASKED} GROUP BY instance, statement)
SELECT totals.*, kinds[1] AS top_wait, 1e2 * times[1] / all_waiting AS top_wait_pct,
       kinds[2] AS second_wait, 1e2 * times[2] / all_waiting AS second_wait_pct
FROM totals LEFT JOIN waits USING (instance, statement)
"""

WORKLOAD_PROFILE = f"""
SELECT hour_start, statement, count(*) AS calls, count(*) / 60 AS calls_per_minute,
       sum(duration_ms)::BIGINT AS total_ms, avg(duration_ms) AS avg_ms,
       quantile_cont(duration_ms::DOUBLE, 0.95) AS p95_ms,
       sum(rows_examined)::BIGINT AS rows_examined, sum(rows_returned)::BIGINT AS rows_returned
FROM {_MASKED} GROUP BY ALL
"""

WAIT_PROFILE = f"""
SELECT *, 1e2 * wait_ms / sum(wait_ms) OVER (PARTITION BY hour_start, statement) AS share_pct
FROM (SELECT hour_start, statement, wait_type, count(*) AS samples, sum(wait_ms)::BIGINT AS wait_ms
      FROM {_MASKED} WHERE wait_type IS NOT NULL AND wait_ms > 0 GROUP BY ALL)
"""

SLOW_QUERY_LOG = f"""
SELECT sample_id, instance, ts, duration_ms, duration_ms >= 200 AS capture_plan, sql_text
FROM {_SAMPLES} WHERE duration_ms >= 100
"""

LATENCY_PERCENTILE_BOUNDS = f"""
SELECT if(instance IS NULL, 'fleet', 'server') AS scope, instance, len(sorted) AS calls,
       list_avg(sorted) AS avg_ms, sorted[-1] AS max_ms,
       sorted[greatest(945 * calls // 1000, 1)] AS lowest_p95_ms,
       sorted[(955 * calls + 999) // 1000] AS highest_p95_ms
FROM (SELECT instance, list(duration_ms ORDER BY duration_ms) AS sorted FROM {_SAMPLES}
      WHERE duration_ms IS NOT NULL GROUP BY ROLLUP (instance) HAVING count(*) > 0)
"""

WAIT_TIMELINE = f"""
SELECT *, 1e2 * wait_ms / sum(wait_ms) OVER (PARTITION BY instance, period_start) AS share_pct
FROM (SELECT instance, {_HOUR} AS period_start, wait_type, count(*) AS samples,
             sum(wait_ms)::BIGINT AS wait_ms
      FROM {_SAMPLES} WHERE wait_type IS NOT NULL AND wait_ms > 0 GROUP BY ALL)
"""

SERVICE_THROUGHPUT = f"""
SELECT {_HOUR} AS period_start, service, count(*) AS calls, count(*) / 60 AS calls_per_minute,
       avg(duration_ms) AS avg_ms, sum(duration_ms)::BIGINT AS total_ms,
       sum(if(wait_type IS NOT NULL AND wait_ms > 0, wait_ms, 0))::BIGINT AS wait_ms
FROM {_SAMPLES} JOIN ({QUERY_TAGS}) USING (sample_id) GROUP BY ALL
"""

FLEET_OVERVIEW = f"""
WITH traffic AS (
    SELECT instance, count(*) AS calls, avg(duration_ms) AS avg_ms,
           count(*) / nullif((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6, 0) AS calls_per_second
    FROM {_SAMPLES} GROUP BY ALL),
main_waits AS (
    SELECT instance, first(wait_type ORDER BY waited DESC, wait_type) AS main_wait,
           1e2 * max(waited) / sum(waited) AS main_wait_pct
    FROM (SELECT instance, wait_type, sum(wait_ms) AS waited FROM ({WAIT_TIMELINE}) GROUP BY ALL)
    GROUP BY ALL),
sessions AS (
    SELECT instance, count(*) OVER (PARTITION BY instance, snapshot_ts) AS connections,
           [t FOR t IN waiting_tasks IF nullif(t.blocking_session_id, session_id) > 0] AS blocks
    FROM (SELECT DISTINCT * FROM session_stats)),
loads AS (
    SELECT instance, min(connections) AS min_connections, max(connections) AS max_connections,
           100 * count(*) FILTER (len(blocks) > 0) / count(*) AS blocked_pct
    FROM sessions GROUP BY ALL)
SELECT instance, coalesce(calls, 0) AS calls, calls_per_second, avg_ms, min_connections,
       max_connections, blocked_pct, main_wait, main_wait_pct
FROM traffic FULL JOIN loads USING (instance) LEFT JOIN main_waits USING (instance)
"""
