"""Schemas, primary keys and constraints for all tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Enum values for the credit and order tables, in declaration order.
PROPOSAL_STATUSES = ("PENDING", "ANALYZING", "APPROVED", "REJECTED", "DISBURSED")
PROPOSAL_TYPES = ("PERSONAL", "PAYROLL", "VEHICLE", "HOME_EQUITY")
ANALYSIS_TYPES = ("AUTO", "MANUAL", "FRAUD_CHECK", "BUREAU_CHECK")
RECOMMENDATIONS = ("APPROVE", "REJECT", "MANUAL_REVIEW")
CONTRACT_STATUSES = ("ACTIVE", "PAID_OFF", "DEFAULTED", "RENEGOTIATED")
INSTALLMENT_STATUSES = ("PENDING", "PAID", "OVERDUE", "PARTIALLY_PAID")
TRANSACTION_TYPES = ("DISBURSEMENT", "PAYMENT", "FEE", "ADJUSTMENT")
AUDITED_ENTITIES = ("PROPOSAL", "CONTRACT", "CUSTOMER")
ORDER_STATUSES = ("pending", "completed", "cancelled")


@dataclass(frozen=True)
class Table:
    """A table's schema and the constraints that a database would enforce but Parquet does not."""

    schema: str
    key: str | None = None
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)
    listed_values: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    defaults: Mapping[str, str | int] = field(default_factory=dict)


_CREDIT_TABLES = {
    "credit_customers": Table(
        """customer_id bigint, cpf string, full_name string, email string, phone string,
        birth_date date, credit_score int, monthly_income decimal(12,2), created_at timestamp,
        updated_at timestamp""",
        key="customer_id",
        required=("customer_id", "cpf", "full_name"),
        unique=("cpf",),
        max_lengths={"cpf": 11, "full_name": 200, "email": 100, "phone": 20},
    ),
    "credit_proposals": Table(
        """proposal_id bigint, customer_id bigint, requested_amount decimal(12,2),
        approved_amount decimal(12,2), interest_rate decimal(5,2), installment_count int,
        status string, proposal_type string, created_at timestamp, updated_at timestamp,
        analyzed_at timestamp, analyzed_by string, service_id int, risk_score int""",
        key="proposal_id",
        required=("proposal_id", "customer_id", "requested_amount", "status"),
        max_lengths={"status": 50, "proposal_type": 50, "analyzed_by": 100},
        parents={"customer_id": "credit_customers"},
        listed_values={"status": PROPOSAL_STATUSES},
    ),
    "credit_analysis": Table(
        """analysis_id bigint, proposal_id bigint, analysis_type string, score int,
        risk_level string, recommendation string, observations string, processing_time_ms int,
        created_at timestamp""",
        key="analysis_id",
        required=("analysis_id", "proposal_id"),
        max_lengths={"analysis_type": 50, "risk_level": 20, "recommendation": 50},
        parents={"proposal_id": "credit_proposals"},
        listed_values={"recommendation": RECOMMENDATIONS},
    ),
    "credit_contracts": Table(
        """contract_id bigint, proposal_id bigint, contract_number string,
        principal_amount decimal(12,2), interest_rate decimal(5,2), installment_count int,
        installment_value decimal(12,2), first_due_date date, status string,
        disbursed_at timestamp, created_at timestamp""",
        key="contract_id",
        required=(
            "contract_id",
            "proposal_id",
            "contract_number",
            "principal_amount",
            "interest_rate",
            "installment_count",
            "installment_value",
        ),
        unique=("contract_number",),
        max_lengths={"contract_number": 50, "status": 50},
        parents={"proposal_id": "credit_proposals"},
        listed_values={"status": CONTRACT_STATUSES},
    ),
    "installments": Table(
        """installment_id bigint, contract_id bigint, installment_number int, due_date date,
        amount decimal(12,2), paid_amount decimal(12,2), paid_at timestamp, status string,
        days_overdue int, created_at timestamp""",
        key="installment_id",
        required=(
            "installment_id",
            "contract_id",
            "installment_number",
            "due_date",
            "amount",
        ),
        max_lengths={"status": 50},
        parents={"contract_id": "credit_contracts"},
        listed_values={"status": INSTALLMENT_STATUSES},
        defaults={"days_overdue": 0},
    ),
    "credit_transactions": Table(
        """transaction_id bigint, contract_id bigint, transaction_type string,
        amount decimal(12,2), description string, processed_by string, created_at timestamp""",
        key="transaction_id",
        required=("transaction_id", "amount"),
        max_lengths={"transaction_type": 50, "processed_by": 100},
        listed_values={"transaction_type": TRANSACTION_TYPES},
    ),
    "audit_log": Table(
        """log_id bigint, entity_type string, entity_id bigint, action string,
        user_service string, changes string, created_at timestamp""",
        key="log_id",
        required=("log_id",),
        max_lengths={"entity_type": 50, "action": 100, "user_service": 100},
        listed_values={"entity_type": AUDITED_ENTITIES},
    ),
    "service_requests": Table(
        """request_id bigint, operation string, requested_at timestamp, customer_id bigint,
        proposal_id bigint, product_id bigint, cpf string, full_name string, email string,
        amount string, installment_count int, proposal_type string, expected_status string,
        new_status string, quantity int, changes string"""
    ),
}

_ORDER_TABLES = {
    "sales_orders": Table(
        """order_id bigint, customer_id bigint, amount decimal(10,2), status string,
        created_at timestamp""",
        key="order_id",
        required=("order_id", "customer_id", "amount", "status", "created_at"),
        max_lengths={"status": 20},
        listed_values={"status": ORDER_STATUSES},
        defaults={"status": "pending"},
    ),
    "order_items": Table(
        "item_id bigint, order_id bigint, product_id bigint, quantity int, price decimal(10,2)",
        key="item_id",
        required=("item_id", "order_id", "product_id", "quantity", "price"),
    ),
    "inventory": Table(
        "product_id bigint, stock int, last_updated timestamp",
        key="product_id",
        required=("product_id", "stock", "last_updated"),
    ),
    # Exported order data uses the TPC-H schema.
    "orders": Table(
        """o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz"""
    ),
    "lineitem": Table(
        """l_orderkey bigint, l_partkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double"""
    ),
    "part": Table("p_partkey bigint, p_size int"),
}

_METRIC_POINTS = Table(
    "instance string, metric string, labels map<string,string>, ts timestamp, value double"
)

_TELEMETRY_TABLES = {
    "query_samples": Table(
        """sample_id bigint, instance string, ts timestamp, sql_text string, duration_ms bigint,
        wait_type string, wait_ms bigint, cpu_ms bigint, logical_reads bigint,
        physical_reads bigint, rows_examined bigint, rows_returned bigint"""
    ),
    "trace_spans": Table(
        """span_id string, trace_id string, parent_span_id string, service string,
        resource string, start_ts timestamp, duration_ms bigint, tags map<string,string>"""
    ),
    "metric_samples": _METRIC_POINTS,
    "metric_details": _METRIC_POINTS,
    "statement_stats": Table(
        """instance string, snapshot_ts timestamp, query_id bigint, engine string,
        database_id int, query_text string, execution_count bigint, total_exec_time double,
        mean_exec_time double, stddev_exec_time double, row_count bigint, shared_blks_hit bigint,
        shared_blks_read bigint, plan_handle string, total_elapsed_time bigint,
        max_elapsed_time bigint, total_worker_time bigint, total_logical_reads bigint,
        total_physical_reads bigint, total_logical_writes bigint, statement_start_offset int,
        statement_end_offset int, last_execution_time timestamp"""
    ),
    "session_stats": Table(
        """instance string, snapshot_ts timestamp, session_id bigint, engine string,
        is_observer boolean, is_user_process boolean, database_name string, login_name string,
        host_name string, program_name string, status string, cpu_time bigint,
        memory_usage bigint, open_transaction_count int, last_request_start_time timestamp,
        last_request_end_time timestamp, wait_event_type string, wait_event string,
        query_text string,
        request struct<status string, command string, cpu_time bigint, total_elapsed_time bigint,
            wait_type string, wait_time bigint, blocking_session_id bigint>,
        waiting_tasks array<struct<resource_address string, blocking_session_id bigint,
            wait_type string>>,
        lock_requests array<struct<lock_owner_address string, resource_type string,
            resource_description string, request_mode string, request_status string>>"""
    ),
    "server_stats": Table("""instance string, snapshot_ts timestamp,
        database_names array<struct<database_id int, name string>>,
        wait_stats array<struct<wait_type string, wait_time_ms bigint,
            waiting_tasks_count bigint>>,
        perf_counters array<struct<object_name string, counter_name string, instance_name string,
            cntr_type int, cntr_value bigint>>,
        buffer_pages array<struct<database_id int, page_id bigint>>,
        cached_plans array<struct<plan_handle string, usecounts bigint, size_in_bytes bigint,
            query_plan string, query_text string>>"""),
    "table_stats": Table(
        """instance string, snapshot_ts timestamp, object_id bigint, engine string,
        database_id int, schema_name string, table_name string, is_user_table boolean,
        seq_scan bigint, seq_tup_read bigint, idx_scan bigint, idx_tup_fetch bigint,
        n_live_tup bigint, n_dead_tup bigint, last_vacuum timestamp, last_autovacuum timestamp,
        last_analyze timestamp, heap_blks_read bigint, heap_blks_hit bigint, table_bytes bigint,
        total_bytes bigint,
        index_list array<struct<index_id int, name string, type_desc string, idx_scan bigint,
            index_bytes bigint, avg_fragmentation_in_percent double, page_count bigint>>,
        index_usage array<struct<index_id int, user_seeks bigint, user_scans bigint,
            user_lookups bigint, user_updates bigint>>,
        missing_indexes array<struct<index_handle bigint, equality_columns string,
            inequality_columns string, included_columns string, user_seeks bigint,
            user_scans bigint, avg_total_user_cost double, avg_user_impact double>>"""
    ),
}

TABLES: Mapping[str, Table] = _CREDIT_TABLES | _ORDER_TABLES | _TELEMETRY_TABLES
