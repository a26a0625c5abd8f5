"""DuckDB SQL equivalents of the credit jobs, run with their default options."""

from tallyglass.plans.duckdb_sql import (
    NOW,
    random_integer_sql,
    rank_sql,
    distinct_requests_sql,
    rounded_ratio_sql,
)

_LAST_DAY = f"created_at >= {NOW} - INTERVAL 24 HOUR"
_LAST_30_DAYS = f"created_at >= {NOW} - INTERVAL 720 HOUR"
_APPROVED = "count(*) FILTER (status = 'APPROVED')"
_AMOUNT = r"""
    CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(round(TRY_CAST(regexp_extract(amount, '-?[0-9]+(\.[0-9]{1,3})?')
                                      AS DECIMAL(38, 3)), 2) AS DECIMAL(12, 2)) END"""


def _mean_amount_sql(column: str) -> str:
    return (
        rounded_ratio_sql(f"sum({column}) * 100", f"count({column}) * 100", 2)
        + "::DECIMAL(12, 2)"
    )


def _decisions_sql(proposals: str) -> str:
    return f"""
    WITH scored AS (
        SELECT p.proposal_id, p.created_at, p.requested_amount,
               CASE WHEN c.customer_id IS NULL THEN 500 ELSE c.credit_score END AS score
        FROM {proposals} p LEFT JOIN credit_customers c ON c.customer_id = p.customer_id
        WHERE p.status = 'PENDING')
    SELECT proposal_id, score, if(score < 400, 'REJECTED', 'APPROVED') AS status,
           (CASE WHEN score >= 600 THEN requested_amount
                 WHEN score >= 400 THEN round(requested_amount * 0.8, 2)
            END)::DECIMAL(12, 2) AS approved_amount,
           {NOW} AS analyzed_at, 'approval-service' AS analyzed_by,
           (SELECT coalesce(max(analysis_id), 0) FROM credit_analysis)
               + row_number() OVER (ORDER BY created_at NULLS LAST, proposal_id) AS analysis_id,
           CASE WHEN score > 700 THEN 'LOW' WHEN score > 500 THEN 'MEDIUM' ELSE 'HIGH'
           END AS risk_level,
           status AS recommendation,
           {random_integer_sql("proposal_id", 50, 500, "processing_time")}::INT AS processing_time_ms
    FROM scored WHERE score IS NOT NULL"""


def _risk_distribution_sql(proposals: str, analyses: str) -> str:
    return f"""
    SELECT proposal_type, status, count(*) AS proposal_count,
           {rounded_ratio_sql("sum(score)", "count(score)", 0)}::INT AS avg_risk_score,
           {_mean_amount_sql("requested_amount")} AS avg_amount,
           coalesce(sum(approved_amount) FILTER (status = 'APPROVED'), 0)::DECIMAL(22, 2)
               AS total_approved
    FROM (FROM {proposals} WHERE {_LAST_30_DAYS})
    LEFT JOIN (SELECT proposal_id, score FROM {analyses}) USING (proposal_id)
    GROUP BY proposal_type, status"""


CREDIT_DATABASE_LOAD = """
WITH p AS (FROM credit_proposals SEMI JOIN credit_customers USING (customer_id)),
     a AS (FROM credit_analysis SEMI JOIN p USING (proposal_id))
SELECT 'customers' AS metric, count(*) AS value FROM credit_customers
UNION ALL SELECT 'proposals', count(*) FROM p
UNION ALL SELECT 'pending', count(*) FROM p WHERE status = 'PENDING'
UNION ALL SELECT 'approved', count(*) FROM p WHERE status = 'APPROVED'
UNION ALL SELECT 'analyses', count(*) FROM a
UNION ALL SELECT 'refused_proposals', count(*) - (SELECT count(*) FROM p) FROM credit_proposals
UNION ALL SELECT 'refused_analyses', count(*) - (SELECT count(*) FROM a) FROM credit_analysis
"""

SEED_CUSTOMERS = f"""
SELECT i AS customer_id, printf('%011d', i) AS cpf, printf('Cliente %d', i) AS full_name,
       printf('cliente%d@example.com', i) AS email, printf('11%09d', i) AS phone,
       make_date(2004 - i % 40, 1, 31) AS birth_date, (300 + i % 600)::INT AS credit_score,
       (1500 + i % 15000)::DECIMAL(12, 2) AS monthly_income,
       {NOW} AS created_at, {NOW} AS updated_at
FROM (SELECT row_number() OVER () AS i FROM credit_customers)
"""

SEED_PROPOSALS = f"""
SELECT i AS proposal_id,
       1 + i % (SELECT greatest(count(*), 1) FROM credit_customers) AS customer_id,
       (1000 + i % 50000)::DECIMAL(12, 2) AS requested_amount,
       if(i % 10 IN (2, 4, 5, 6, 7, 8), requested_amount * 0.9, NULL)::DECIMAL(12, 2)
           AS approved_amount,
       (2.5 + i % 5)::DECIMAL(5, 2) AS interest_rate, (12 * (1 + i % 4))::INT AS installment_count,
       coalesce(['PENDING', 'ANALYZING', 'APPROVED', 'REJECTED', 'DISBURSED'][1 + i % 10],
                'APPROVED') AS status,
       ['PERSONAL', 'PAYROLL', 'VEHICLE', 'HOME_EQUITY'][1 + i % 4] AS proposal_type,
       {NOW} - to_minutes(i % 43200) AS created_at
FROM (SELECT row_number() OVER () AS i FROM credit_proposals)
"""

SEED_ANALYSES = f"""
SELECT proposal_id, row_number() OVER (ORDER BY proposal_id) AS analysis_id,
       ['AUTO', 'MANUAL', 'FRAUD_CHECK', 'BUREAU_CHECK'][1 + i % 4] AS analysis_type,
       (400 + i % 400)::INT AS score,
       ['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'][1 + i % 400 // 100] AS risk_level,
       if(score < 550, 'REJECT', if(score < 600, 'MANUAL_REVIEW', 'APPROVE')) AS recommendation,
       (50 + i % 2000)::INT AS processing_time_ms, {NOW} - to_minutes(i % 43200) AS created_at
FROM (SELECT proposal_id, proposal_id % 216000 + 216000 AS i FROM credit_proposals
      WHERE status IN ('ANALYZING', 'APPROVED', 'REJECTED', 'DISBURSED'))
"""

CUSTOMER_REGISTRATION = f"""
WITH checked AS (
    SELECT request_id, requested_at, cpf,
           coalesce(length(cpf) <= 11 AND length(full_name) <= 200
                    AND coalesce(length(email), 0) <= 100, false) AS valid
    FROM {distinct_requests_sql("customer.create")}),
outcomes AS (
    SELECT *, CASE WHEN NOT valid THEN 'invalid'
                   WHEN cpf IN (SELECT cpf FROM credit_customers) THEN 'exists'
                   WHEN row_number() OVER (PARTITION BY cpf, valid
                                           ORDER BY requested_at, request_id) > 1 THEN 'repeat'
                   ELSE 'inserted' END AS outcome
    FROM checked),
afterwards AS (
    SELECT cpf, customer_id FROM credit_customers
    UNION ALL
    SELECT cpf, (SELECT coalesce(max(customer_id), 0) FROM credit_customers)
                + row_number() OVER (ORDER BY requested_at, request_id)
    FROM outcomes WHERE outcome = 'inserted')
SELECT request_id, cpf, outcome,
       if(valid, (SELECT min(customer_id) FROM afterwards a WHERE a.cpf = outcomes.cpf), NULL)
           AS customer_id
FROM outcomes
"""

PROPOSAL_INTAKE = f"""
WITH outcomes AS (
    SELECT *, {_AMOUNT} AS requested_amount,
           CASE WHEN requested_amount IS NULL THEN 'bad_amount'
                WHEN length(proposal_type) > 50 THEN 'bad_type'
                WHEN customer_id IN (SELECT customer_id FROM credit_customers) THEN 'created'
                ELSE 'unknown_customer' END AS outcome
    FROM {distinct_requests_sql("proposal.create")})
SELECT request_id, outcome,
       CASE WHEN outcome = 'created'
            THEN (SELECT coalesce(max(proposal_id), 0) FROM credit_proposals)
                 + row_number() OVER (PARTITION BY outcome ORDER BY requested_at, request_id)
       END AS proposal_id,
       customer_id, requested_amount, installment_count, proposal_type,
       if(outcome = 'created', 'PENDING', NULL) AS status, requested_at AS created_at
FROM outcomes
"""

PROPOSAL_DECISIONS = _decisions_sql("credit_proposals")

PROPOSAL_SCORING = f"""
SELECT proposal_id, customer_id, credit_score, requested_amount, approved_amount,
       {random_integer_sql("proposal_id", 300, 800, "score")}::INT AS score,
       if(score > 650, 'LOW', if(score > 500, 'MEDIUM', 'HIGH')) AS risk_level,
       if(score > 600, 'APPROVE', 'REJECT') AS recommendation,
       if(score > 600, 'APPROVED', 'REJECTED') AS status,
       {random_integer_sql("proposal_id", 100, 500, "processing_time")}::INT AS processing_time_ms,
       {NOW} AS analyzed_at
FROM credit_proposals p JOIN credit_customers USING (customer_id)
WHERE p.status = 'PENDING'
"""

RISK_SCORE_DECISIONS = f"""
SELECT proposal_id, status, approved_amount, analyzed_at, false AS decided
FROM credit_proposals WHERE status <> 'PENDING' OR risk_score IS NULL
UNION ALL
SELECT proposal_id, if(risk_score < 300, 'REJECTED', 'APPROVED'),
       (CASE WHEN risk_score > 600 THEN requested_amount
             WHEN risk_score >= 300 THEN round(requested_amount * 0.8, 2) END)::DECIMAL(12, 2),
       {NOW}, true
FROM credit_proposals WHERE status = 'PENDING' AND risk_score IS NOT NULL
"""

PROPOSAL_UPDATE_MERGE = f"""
WITH RECURSIVE feed AS (
    SELECT *, row_number() OVER (PARTITION BY proposal_id ORDER BY requested_at, request_id) AS turn
    FROM (SELECT *, {_AMOUNT} AS cents FROM {distinct_requests_sql("proposal.update")})
    WHERE new_status IS NOT NULL AND (amount IS NULL OR cents IS NOT NULL)),
replayed(proposal_id, turn, state) AS (
    SELECT proposal_id, 0::BIGINT,
           struct_pack(status, approved_amount, updated_at, applied := 0::BIGINT)
    FROM credit_proposals
    UNION ALL
    SELECT r.proposal_id, f.turn,
           CASE WHEN coalesce(f.expected_status = r.state.status, true)
                THEN struct_pack(status := f.new_status, approved_amount := f.cents,
                                 updated_at := f.requested_at, applied := r.state.applied + 1)
                ELSE r.state END
    FROM replayed r JOIN feed f ON f.proposal_id = r.proposal_id AND f.turn = r.turn + 1)
SELECT proposal_id, unnest(arg_max(state, turn)) FROM replayed GROUP BY proposal_id
"""

DATABASE_ROUND_TRIP = "SELECT * FROM credit_proposals"

CREDIT_SERVICE_CYCLE = f"""
WITH taken_in AS (
    FROM credit_proposals UNION ALL BY NAME FROM ({PROPOSAL_INTAKE}) WHERE outcome = 'created'),
decided AS ({_decisions_sql("taken_in")}),
final_proposals AS (
    SELECT p.* REPLACE (coalesce(d.status, p.status) AS status,
                        if(d.status IS NULL, p.approved_amount, d.approved_amount)
                            AS approved_amount)
    FROM taken_in p LEFT JOIN decided d ON d.proposal_id = p.proposal_id),
final_analyses AS (FROM credit_analysis UNION ALL BY NAME FROM decided)
{_risk_distribution_sql("final_proposals", "final_analyses")}
"""

RISK_DISTRIBUTION = _risk_distribution_sql("credit_proposals", "credit_analysis")

PRODUCT_PERFORMANCE = f"""
SELECT proposal_type, count(*) AS total_proposals, {_APPROVED} AS approved_count,
       {rounded_ratio_sql("100 * approved_count", "total_proposals", 2)}::DECIMAL(5, 2) AS approval_rate,
       {_mean_amount_sql("requested_amount")} AS avg_requested,
       {_mean_amount_sql("approved_amount")} AS avg_approved,
       {rounded_ratio_sql("sum(processing_time_ms)", "count(processing_time_ms)", 0)}::INT
           AS avg_processing_ms
FROM credit_proposals LEFT JOIN credit_analysis USING (proposal_id)
GROUP BY proposal_type
"""

DAILY_REPORT = f"""
SELECT proposal_type, status, count(*) AS total, avg(requested_amount)::DOUBLE AS avg_amount
FROM credit_proposals WHERE {_LAST_DAY} GROUP BY ALL
"""

DAILY_REPORT_DETAILED = f"""
SELECT proposal_type, status, count(*) AS total, avg(requested_amount)::DOUBLE AS avg_amount,
       sum(requested_amount)::DECIMAL(22, 2) AS total_amount,
       (sum(credit_score) // count(credit_score))::INT AS avg_credit_score,
       count(DISTINCT customer_id) AS unique_customers
FROM (FROM credit_proposals WHERE {_LAST_DAY})
JOIN credit_customers USING (customer_id) LEFT JOIN credit_analysis USING (proposal_id)
GROUP BY ALL
"""

HOURLY_VOLUME = f"""
SELECT hour(make_timestamp(epoch_us(created_at)))::INT AS hour_of_day, count(*) AS total,
       avg(requested_amount)::DOUBLE AS avg_amount
FROM credit_proposals WHERE {_LAST_DAY} GROUP BY ALL
"""

STATUS_BOARD = f"""
SELECT *, 100 * approved / nullif(pending + approved + rejected, 0) AS approval_rate,
       100 * rejected / nullif(pending + approved + rejected, 0) AS rejection_rate,
       100 * pending / nullif(pending + approved + rejected, 0) AS pending_rate
FROM (SELECT (SELECT count(*) FROM credit_customers) AS total_customers,
             count(*) AS total_proposals,
             (SELECT count(*) FROM credit_analysis) AS total_analyses,
             count(*) FILTER (status = 'PENDING') AS pending,
             count(*) FILTER (status = 'ANALYZING') AS analyzing,
             {_APPROVED} AS approved,
             count(*) FILTER (status = 'REJECTED') AS rejected
      FROM credit_proposals)
"""

PORTFOLIO_SUMMARY = f"""
SELECT unnest(['customers', 'proposals', 'pending', 'approved', 'analyses']) AS metric,
       unnest([total_customers, total_proposals, pending, approved, total_analyses]) AS value
FROM ({STATUS_BOARD})
"""

STATUS_DISTRIBUTION = f"""
SELECT status, total, {rounded_ratio_sql("100 * total", "sum(total) OVER ()", 2)}::DECIMAL(5, 2) AS percent
FROM (SELECT status, count(*) AS total FROM credit_proposals GROUP BY ALL)
"""

APPROVAL_BY_TYPE = f"""
SELECT proposal_type, count(*) AS total, {_APPROVED} AS approved,
       count(*) FILTER (status = 'REJECTED') AS rejected,
       {rounded_ratio_sql("100 * approved", "total", 2)}::DECIMAL(5, 2) AS approval_rate
FROM credit_proposals GROUP BY proposal_type
"""

ANALYSIS_TIMES = """
SELECT analysis_type, count(*) AS total,
       (sum(processing_time_ms) // count(processing_time_ms))::INT AS avg_ms,
       min(processing_time_ms) AS min_ms, max(processing_time_ms) AS max_ms,
       100 * count(*) FILTER (recommendation = 'APPROVE') / count(*) AS approve_pct
FROM credit_analysis GROUP BY ALL
"""

RISK_BY_SERVICE = f"""
SELECT service_id, status, count(*) AS proposal_count,
       (sum(risk_score) // count(risk_score))::INT AS avg_risk_score,
       avg(requested_amount)::DOUBLE AS avg_amount,
       if(status = 'APPROVED', sum(approved_amount), 0)::DECIMAL(22, 2) AS total_approved
FROM credit_proposals WHERE {_LAST_30_DAYS} GROUP BY service_id, status
"""

SERVICE_CATALOG_PERFORMANCE = f"""
SELECT service_id, service_name, count(proposal_id) AS total_proposals,
       {_APPROVED} AS approved_count,
       coalesce({rounded_ratio_sql("100 * approved_count", "total_proposals", 2)}, 0)::DECIMAL(5, 2)
           AS approval_rate,
       avg(requested_amount)::DOUBLE AS avg_requested, avg(approved_amount)::DOUBLE AS avg_approved
FROM (VALUES (1, 'Personal Loan'), (2, 'Credit Card'), (3, 'Payroll Loan'), (4, 'Home Equity'),
             (5, 'Vehicle Financing')) catalog(service_id, service_name)
LEFT JOIN credit_proposals USING (service_id)
GROUP BY service_id, service_name
"""

EXACT_APPLICANTS = """
WITH dated AS (
    SELECT proposal_type, customer_id, make_timestamp(epoch_us(created_at))::DATE AS day
    FROM credit_proposals WHERE created_at IS NOT NULL)
SELECT d.proposal_type, d.day, count(*) AS proposal_count, count(DISTINCT customer_id) AS applicants
FROM (SELECT DISTINCT proposal_type, day FROM dated) d
JOIN dated p ON p.proposal_type IS NOT DISTINCT FROM d.proposal_type
            AND p.day BETWEEN d.day - 29 AND d.day
GROUP BY ALL
"""

CUSTOMER_CREDIT_SUMMARY = f"""
SELECT customer_id, full_name, cpf, email, credit_score, count(proposal_id) AS total_proposals,
       {_APPROVED} AS approved_count,
       coalesce(sum(approved_amount) FILTER (status = 'APPROVED'), 0)::DECIMAL(22, 2)
           AS total_credit
FROM credit_customers LEFT JOIN credit_proposals USING (customer_id) GROUP BY ALL
"""

CUSTOMER_CREDIT_LOOKUP = f"""
SELECT r.request_id, s.*
FROM {distinct_requests_sql("customer.lookup")} r JOIN ({CUSTOMER_CREDIT_SUMMARY}) s ON s.cpf = r.cpf
"""

CUSTOMER_HISTORY = f"""
SELECT customer_id, full_name, credit_score, count(proposal_id) AS total_proposals,
       {_APPROVED} AS approved_count, max(p.created_at) AS last_proposal
FROM credit_customers LEFT JOIN credit_proposals p USING (customer_id) GROUP BY ALL
"""

CUSTOMER_PROPOSAL_STATS = """
SELECT customer_id, full_name, count(proposal_id) AS total_proposals,
       avg(requested_amount)::DOUBLE AS avg_amount, max(p.created_at) AS last_proposal
FROM credit_customers LEFT JOIN credit_proposals p USING (customer_id)
WHERE credit_score > 700 GROUP BY ALL
"""

SCORE_BANDS = f"""
SELECT CASE WHEN credit_score < 400 THEN '<400' WHEN credit_score < 600 THEN '400-599'
            WHEN credit_score < 700 THEN '600-699' WHEN credit_score < 800 THEN '700-799'
            ELSE '800+' END AS band,
       count(DISTINCT customer_id) AS total_customers, count(proposal_id) AS total_proposals,
       avg(requested_amount)::DOUBLE AS avg_amount, {_APPROVED} AS approved
FROM credit_customers LEFT JOIN credit_proposals USING (customer_id) GROUP BY ALL
"""

PROPOSAL_TIMELINE = """
SELECT proposal_id, customer_id, requested_amount, status,
       (sum(requested_amount) OVER with_ties)::DECIMAL(22, 2) AS running_total,
       row_number() OVER newest_first AS rn, lead(requested_amount) OVER newest_first AS prev_amount
FROM credit_proposals
WINDOW with_ties AS (PARTITION BY customer_id ORDER BY created_at NULLS LAST),
       newest_first AS (PARTITION BY customer_id
                        ORDER BY created_at DESC NULLS FIRST, proposal_id DESC)
"""

PROPOSALS_BY_STATUS = f"""
SELECT status, {rank_sql("p.created_at DESC NULLS LAST, proposal_id DESC", "status")},
       proposal_id, customer_id, requested_amount, p.created_at, full_name, credit_score
FROM credit_proposals p JOIN credit_customers USING (customer_id)
WHERE status IN ('PENDING', 'ANALYZING', 'APPROVED', 'REJECTED')
QUALIFY rank <= 100
"""

RECENT_PROPOSALS = """
SELECT (row_number() OVER (ORDER BY created_at DESC NULLS LAST, proposal_id DESC))::INT AS rank,
       proposal_id, status, format('{:,.2f}', requested_amount::DOUBLE) AS amount_text,
       strftime(make_timestamp(epoch_us(created_at)), '%H:%M:%S') AS time_text
FROM credit_proposals QUALIFY rank <= 5
"""

PENDING_QUEUE = """
SELECT proposal_id,
       row_number() OVER (ORDER BY p.created_at NULLS LAST, proposal_id) AS queue_position,
       customer_id, requested_amount, p.created_at, credit_score, monthly_income, cpf
FROM credit_proposals p LEFT JOIN credit_customers USING (customer_id) WHERE status = 'PENDING'
"""

LARGE_APPROVED = (
    "FROM credit_proposals WHERE status = 'APPROVED' AND requested_amount > 10000"
)

CROSS_TOTALS = """
SELECT count(*) AS pair_count, avg(requested_amount)::DOUBLE AS avg_amount,
       sum(requested_amount)::DECIMAL(38, 2) AS total_amount
FROM credit_proposals, (FROM credit_customers WHERE customer_id < 100)
"""

PRIME_PAIRS = """
SELECT (row_number() OVER (ORDER BY requested_amount DESC, proposal_id, analysis_id,
                                    customer_id))::INT AS rank, *
FROM (SELECT c.customer_id, proposal_id, analysis_id, full_name, credit_score, requested_amount,
             status, risk_level
      FROM credit_proposals JOIN credit_analysis USING (proposal_id), credit_customers c
      WHERE credit_score > 800 AND requested_amount > 40000
      ORDER BY requested_amount DESC, proposal_id, analysis_id, c.customer_id LIMIT 100)
"""

MATH_HASH_SCAN = """
SELECT proposal_id AS i, sqrt(proposal_id) AS square_root, ln(proposal_id + 1e0) AS logarithm,
       proposal_id ** 0.5 AS half_power, md5(proposal_id::VARCHAR) AS hash_md5
FROM credit_proposals WHERE proposal_id > 0 AND starts_with(hash_md5, 'a')
"""

CHANGE_DOCUMENTS = r"""
WITH documents AS (
    SELECT request_id, changes,
           -- DuckDB also lets NaN, Infinity and trailing commas pass.
           json_valid(changes) AND NOT regexp_matches(
               regexp_replace(changes, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
               AS is_valid
    FROM (SELECT DISTINCT request_id, changes FROM service_requests WHERE changes IS NOT NULL)),
members AS (
    SELECT request_id, m.key, arg_max_null(m.value, m.id) AS value
    FROM documents, json_each(if(is_valid, changes, '{}')) m GROUP BY ALL),
statuses AS (
    SELECT request_id, members.key || '.status' AS key, arg_max_null(m.value, m.id) AS value
    FROM members, json_each(members.value) m WHERE m.key = 'status' GROUP BY ALL),
texts AS (
    SELECT request_id, key, value ->> '$' AS text
    FROM (FROM members WHERE key = 'reason' UNION ALL FROM statuses)
    WHERE json_type(value) = 'VARCHAR')
SELECT request_id, is_valid,
       (SELECT text FROM texts t WHERE t.request_id = d.request_id AND key = 'reason') AS reason,
       (SELECT text FROM texts t WHERE t.request_id = d.request_id AND key = 'before.status')
           AS status_before,
       (SELECT text FROM texts t WHERE t.request_id = d.request_id AND key = 'after.status')
           AS status_after,
       (SELECT json_array_length(value)::INT FROM members m
        WHERE m.request_id = d.request_id AND key = 'fields' AND json_type(value) = 'ARRAY')
           AS field_count
FROM documents d
"""

CONSTRAINT_VIOLATIONS = """
WITH checks(table_name, rows_checked, rules) AS (
    SELECT 'credit_customers', count(*), MAP {
        'primary_key': count(*) FILTER (same_key > 1),
        'unique': count(*) FILTER (same_cpf > 1),
        'not_null': count(*) FILTER (customer_id IS NULL OR cpf IS NULL OR full_name IS NULL),
        'length': count(*) FILTER (length(cpf) > 11 OR length(phone) > 20 OR length(email) > 100
                                   OR length(full_name) > 200)}
    FROM (SELECT *, count(customer_id) OVER (PARTITION BY customer_id) AS same_key,
                 count(cpf) OVER (PARTITION BY cpf) AS same_cpf FROM credit_customers)
    UNION ALL
    SELECT 'credit_proposals', count(*), MAP {
        'primary_key': count(*) FILTER (same_key > 1),
        'foreign_key': count(*) FILTER (has_parent IS NOT TRUE),
        'not_null': count(*) FILTER (proposal_id IS NULL OR customer_id IS NULL
                                     OR requested_amount IS NULL OR status IS NULL),
        'length': count(*) FILTER (length(status) > 50 OR length(proposal_type) > 50
                                   OR length(analyzed_by) > 100),
        'listed_value': count(*) FILTER (
            status NOT IN ('PENDING', 'ANALYZING', 'APPROVED', 'REJECTED', 'DISBURSED'))}
    FROM (SELECT *, count(proposal_id) OVER (PARTITION BY proposal_id) AS same_key,
                 customer_id IN (SELECT customer_id FROM credit_customers) AS has_parent
          FROM credit_proposals)
    UNION ALL
    SELECT 'credit_analysis', count(*), MAP {
        'primary_key': count(*) FILTER (same_key > 1),
        'foreign_key': count(*) FILTER (has_parent IS NOT TRUE),
        'not_null': count(*) FILTER (analysis_id IS NULL OR proposal_id IS NULL),
        'length': count(*) FILTER (length(analysis_type) > 50 OR length(risk_level) > 20
                                   OR length(recommendation) > 50),
        'listed_value': count(*) FILTER (
            recommendation NOT IN ('APPROVE', 'REJECT', 'MANUAL_REVIEW'))}
    FROM (SELECT *, count(analysis_id) OVER (PARTITION BY analysis_id) AS same_key,
                 proposal_id IN (SELECT proposal_id FROM credit_proposals) AS has_parent
          FROM credit_analysis))
SELECT table_name, unnest(map_keys(rules)) AS rule, rows_checked,
       unnest(map_values(rules)) AS violations
FROM checks
"""
