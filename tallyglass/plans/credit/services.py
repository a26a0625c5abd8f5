"""Credit services, implemented as steps that stage their writes in a single store `Change`.

Batch and streaming jobs share these steps, each processing the requests for its own operation.
Steps are idempotent: they skip requests the store has already logged, or find no work left to do.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from tallyglass.operators.constraints import compute_column_statistics
from tallyglass.operators.joins import union_all
from tallyglass.operators.mutations import compute_updated_rows
from tallyglass.plans.credit import decisions, intake, updates
from tallyglass.plans.credit.terms import has_status
from tallyglass.plans.requests import select_unprocessed
from tallyglass.scratch import materialize
from tallyglass.sources.layouts import PARTITION_LAYOUTS
from tallyglass.sources.store import Change

CUSTOMERS = "credit_customers"
PROPOSALS = "credit_proposals"
ANALYSES = "credit_analysis"
AUDIT_LOG = "audit_log"
INTAKE_LOG = "proposal_requests"
UPDATE_LOG = "proposal_updates"
UPDATE_HISTORIES = "proposal_update_histories"
LOOKUP_LOG = "customer_lookups"
REJECTED_REQUESTS = "refused_proposal_requests"
REJECTED_UPDATES = "refused_proposal_updates"
STATISTICS = "table_statistics"

# Tables that record service activity on proposals. Replacing the proposals invalidates them.
PROPOSAL_HISTORY_TABLES = (
    AUDIT_LOG,
    INTAKE_LOG,
    UPDATE_LOG,
    UPDATE_HISTORIES,
    LOOKUP_LOG,
    REJECTED_REQUESTS,
    REJECTED_UPDATES,
)


def load(
    change: Change, customers: DataFrame, proposals: DataFrame, analyses: DataFrame
) -> None:
    """Overwrite the three credit tables, rejecting orphan rows, and compute column statistics."""
    change.drop(*PROPOSAL_HISTORY_TABLES)
    table_writes = {CUSTOMERS: change.replace(CUSTOMERS, customers)}

    valid_df, orphans_df = split_orphans(proposals, customers, "customer_id")
    change.replace("refused_proposals", orphans_df)
    table_writes[PROPOSALS] = change.replace(
        PROPOSALS, PARTITION_LAYOUTS[PROPOSALS].cluster(valid_df)
    )

    valid_df, orphans_df = split_orphans(
        analyses, table_writes[PROPOSALS].result(), "proposal_id"
    )
    change.replace("refused_analyses", orphans_df)
    table_writes[ANALYSES] = change.replace(ANALYSES, valid_df)

    column_stats = (
        compute_column_statistics(write.result()).withColumn("table_name", lit(name))
        for name, write in table_writes.items()
    )
    change.replace(STATISTICS, union_all(column_stats))


def register_customers(change: Change, validated_requests: DataFrame) -> DataFrame:
    """Insert customers with a new tax id and return the requests that created them."""
    invalid_df = (
        validated_requests.filter(~col("valid"))
        .drop("valid")
        .withColumn("reason", lit("invalid"))
    )
    change.append_new(
        "refused_customer_requests", invalid_df.distinct(), ["request_id"]
    )
    existing_customers = change.store.read(CUSTOMERS)
    last_id = change.last_id(CUSTOMERS)
    new_registrations = materialize(
        intake.select_new_registrations(validated_requests, existing_customers, last_id)
    )
    change.append(CUSTOMERS, intake.build_customer_rows(new_registrations))
    return new_registrations


def ingest_proposals(
    change: Change,
    requests: DataFrame,
    customers: DataFrame | None = None,
    *,
    service: str = intake.INTAKE_SERVICE,
) -> DataFrame:
    """Create proposals from unprocessed requests, log each outcome, and return the created ones.

    `customers` defaults to the store's full table. Each proposal is audited under `service`.
    """
    store = change.store
    outcomes = intake.get_intake_outcomes(
        select_unprocessed(requests, store, INTAKE_LOG),
        store.read(CUSTOMERS) if customers is None else customers,
        change.last_id(PROPOSALS),
        spread_like=requests,
    )
    outcomes = change.append(INTAKE_LOG, outcomes).result()

    created_df = outcomes.filter(col("outcome") == "created")
    change.append(PROPOSALS, intake.build_proposal_rows(created_df))
    change.append(
        AUDIT_LOG,
        intake.build_audit_rows(created_df, change.last_id(AUDIT_LOG), service),
    )
    change.append(REJECTED_REQUESTS, outcomes.filter(col("outcome") != "created"))
    return created_df


def decide_pending_proposals(
    change: Change, *, as_of: datetime, **options
) -> DataFrame:
    """Decide all pending proposals by customer credit score and return the decisions."""
    store = change.store
    decisions_df = decisions.decide_by_credit_score(
        store.read(PROPOSALS), store.read(CUSTOMERS), as_of=as_of, **options
    ).withColumn("updated_at", col("analyzed_at"))
    update_cols = (
        "status",
        "approved_amount",
        "updated_at",
        "analyzed_at",
        "analyzed_by",
    )
    return record_decisions(change, decisions_df, update_cols)


def record_decisions(
    change: Change, decisions_df: DataFrame, update_cols: tuple[str, ...]
) -> DataFrame:
    """Update `update_cols` on the decided proposals and append an analysis for each."""
    proposals = change.store.read(PROPOSALS)
    is_pending = has_status("PENDING")
    decisions_with_ids = materialize(
        decisions.with_analysis_ids(
            decisions_df,
            change.last_id(ANALYSES),
            spread_like=proposals.filter(is_pending),
        )
    )
    new_values = decisions_with_ids.select("proposal_id", *update_cols)
    updated_rows = compute_updated_rows(
        proposals, new_values, "proposal_id", guard=is_pending
    )
    change.upsert(PROPOSALS, updated_rows, ["proposal_id"])
    change.append(ANALYSES, decisions.build_analysis_rows(decisions_with_ids))
    return decisions_with_ids


def log_updates(
    change: Change, requests: DataFrame, proposals: DataFrame, log_table: str
) -> DataFrame:
    """Validate update requests not yet in `log_table`, log them with this `run` and return them."""
    validated_requests = updates.validate_updates(
        select_unprocessed(requests, change.store, log_table), proposals
    )
    return change.append(
        log_table, validated_requests.withColumn("run", lit(change.store.version + 1))
    ).result()


def merge_updates(change: Change, requests: DataFrame) -> None:
    """Apply unprocessed update requests, replaying them in order with those from earlier runs."""
    store = change.store
    proposals = store.read(PROPOSALS)
    logged_requests, histories = ingest_updates(change, requests, proposals)
    if UPDATE_LOG in store.tables:
        logged_requests = materialize(
            updates.select_requests_to_replay(
                logged_requests.union(store.read(UPDATE_LOG)), histories
            )
        )
    record_updates(
        change,
        proposals,
        histories,
        materialize(updates.compute_net_changes(logged_requests)),
    )


def ingest_updates(
    change: Change, requests: DataFrame, proposals: DataFrame, *, resume: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Log new update requests and record rejections. Return the requests and affected histories."""
    store = change.store
    new_requests = log_updates(change, requests, proposals, UPDATE_LOG)
    change.append(REJECTED_UPDATES, new_requests.filter(isnotnull("reason")))
    stored_histories = (
        store.read(UPDATE_HISTORIES) if UPDATE_HISTORIES in store.tables else None
    )
    return new_requests, materialize(
        updates.get_replay_start_points(new_requests, stored_histories, resume=resume)
    )


def record_updates(
    change: Change, proposals: DataFrame, histories: DataFrame, net_changes: DataFrame
) -> None:
    """Upsert each updated proposal's net change and the final state of its history."""
    new_values = net_changes.select(
        "proposal_id", "status", "approved_amount", "updated_at"
    )
    change.upsert(
        PROPOSALS,
        compute_updated_rows(proposals, new_values, "proposal_id"),
        ["proposal_id"],
    )
    change.upsert(
        UPDATE_HISTORIES,
        updates.finalize_histories(histories, net_changes),
        ["proposal_id"],
    )


def split_orphans(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `child_df` into rows with a matching parent and orphans with a rejection `reason`."""
    valid_df = child_df.join(parent_df, join_key, "semi").select(child_df.columns)
    orphans_df = child_df.join(parent_df, join_key, "anti").select(child_df.columns)
    return valid_df, orphans_df.withColumn("reason", lit(f"unknown {join_key}"))
