"""DuckDB reference queries for each streaming job's output after all input is processed."""

from tallyglass.plans.credit import duckdb_sql as credit
from tallyglass.plans.metrics import duckdb_sql as metrics
from tallyglass.plans.orders import duckdb_sql as orders
from tallyglass.plans.tracing import duckdb_sql as tracing

# The proposal IDs assume that all requests arrive in a single micro-batch.
STREAM_INTAKE = f"""
SELECT * EXCLUDE (outcome), 1::BIGINT AS audit_rows
FROM ({credit.PROPOSAL_INTAKE}) WHERE outcome = 'created'
"""

STREAM_DECISIONS = f"""
SELECT proposal_id, score, status, approved_amount, risk_level, recommendation
FROM ({credit.PROPOSAL_DECISIONS})
"""

STREAM_STATUS_BOARD = f"""
SELECT status, count(*) FILTER (opening) AS opening_count,
       count(*) FILTER (NOT opening) AS current_count
FROM (SELECT status, true AS opening FROM credit_proposals
      UNION ALL SELECT status, false FROM ({credit.PROPOSAL_UPDATE_MERGE}))
GROUP BY ALL
"""

STREAM_ROLLING_REPORT = """
SELECT to_timestamp(first_hour * 3600) AS window_start,
       to_timestamp((first_hour + 24) * 3600) AS window_end, proposal_type, status,
       count(*) AS total, avg(requested_amount)::DOUBLE AS avg_amount
FROM (SELECT *, floor(epoch_us(created_at) / 36e8) - unnest(range(24)) AS first_hour
      FROM credit_proposals WHERE created_at IS NOT NULL)
GROUP BY ALL
"""

STREAM_INVENTORY = (
    f"SELECT *, stock < 100 AS is_low FROM ({orders.INVENTORY_ADJUSTMENT})"
)

STREAM_METRIC_WINDOWS = f"""
SELECT instance, metric, labels, to_timestamp(floor(epoch_us(ts) / 6e7) * 60) AS window_start,
       max(ts) AS last_ts, last(value ORDER BY ts, value) AS last_value, min(value) AS min_value,
       max(value) AS max_value
FROM {metrics.USABLE_SAMPLES} GROUP BY instance, metric, entries, labels, window_start
"""

STREAM_COUNTER_RATE = metrics.COUNTER_RATE

STREAM_TRACE_CORRELATION = f"""
SELECT sample_id, trace_id, span_id, instance, wait_type, db_ms, span_ms,
       span_ms - db_ms AS client_ms
FROM ({tracing.TRACE_CORRELATION})
JOIN (SELECT DISTINCT sample_id, instance FROM query_samples) USING (sample_id)
WHERE matched
"""
