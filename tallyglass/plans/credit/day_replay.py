"""Replay registrations, proposals, updates and lookups as if the requests ran serially.

No request type depends on a later type in that list, so each type is processed as one batch, in
that order. Each new row carries the sequence key of the request that created it and is visible
only to later requests. Lookup results are point-in-time totals, computed as a running sum over
the customer's proposal events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tallyglass.functions.numbers import MONEY_TOTAL_TYPE, null_to_zero
from tallyglass.operators.joins import left_join_salting_nulls
from tallyglass.operators.skew import salted_join
from tallyglass.operators.sorting import asc
from tallyglass.operators.windows import with_window_measures, lag, running_sum
from tallyglass.plans.credit import intake, services, updates
from tallyglass.plans.credit.services import CUSTOMERS, LOOKUP_LOG, PROPOSALS
from tallyglass.plans.credit.terms import has_status
from tallyglass.plans.requests import (
    REQUEST_ORDER,
    exists_at_request_time,
    filter_by_operation,
    sequence_key,
    select_unprocessed,
    ensure_creation_sequence,
)
from tallyglass.scratch import materialize
from tallyglass.sources.store import Change

# Rows that predate the first request have a null sequence key and must sort first.
_REQUEST_SORT_ORDER = tuple(asc(name, nulls_first=True) for name in REQUEST_ORDER)
_TOTAL_COLUMNS = ("total_proposals", "approved_count", "total_credit")


def replay_requests(change: Change, requests: DataFrame) -> None:
    """Apply unprocessed requests on top of previous runs and log the lookup results."""
    store = change.store
    registrations = intake.validate_registrations(
        filter_by_operation(requests, "customer.create")
    )
    accepted_registrations = services.register_customers(
        change, registrations
    ).withColumn("created_in", sequence_key())
    new_customers = _with_creation_sequence(
        intake.build_customer_rows(accepted_registrations),
        accepted_registrations,
        "customer_id",
    )
    customers = ensure_creation_sequence(store.read(CUSTOMERS)).unionByName(
        new_customers
    )

    accepted_proposals = services.ingest_proposals(
        change, filter_by_operation(requests, "proposal.create"), customers
    )
    accepted_proposals = accepted_proposals.withColumn(
        "created_in", sequence_key("created_at")
    )
    new_proposals = _with_creation_sequence(
        intake.build_proposal_rows(accepted_proposals),
        accepted_proposals,
        "proposal_id",
    )
    proposals = ensure_creation_sequence(store.read(PROPOSALS)).unionByName(
        new_proposals
    )

    update_requests = filter_by_operation(requests, "proposal.update")
    logged_updates, histories = services.ingest_updates(
        change, update_requests, proposals, resume=False
    )
    applied_changes = materialize(updates.get_applied_changes(logged_updates))
    latest_change = max_by(
        struct("status", "approved_amount", "updated_at"), sequence_key()
    )
    net_changes = applied_changes.groupBy("proposal_id").agg(
        latest_change.alias("last"), count("*").alias("applied")
    )
    services.record_updates(
        change,
        proposals.drop("created_in"),
        histories,
        net_changes.select("*", "last.*"),
    )

    lookups = select_unprocessed(
        filter_by_operation(requests, "customer.lookup"), store, LOOKUP_LOG
    )
    change.append(
        LOOKUP_LOG, _resolve_lookups(lookups, customers, proposals, applied_changes)
    )


def _with_creation_sequence(
    new_rows: DataFrame, requests: DataFrame, join_key: str
) -> DataFrame:
    """Add `created_in`, the sequence key of the request that created each row."""
    return new_rows.join(requests.select(join_key, "created_in"), join_key)


def _resolve_lookups(
    lookups: DataFrame,
    customers: DataFrame,
    proposals: DataFrame,
    applied_changes: DataFrame,
) -> DataFrame:
    """Return each lookup with its customer's details and totals as of the request.

    These columns are null if the customer did not exist at that time.
    """
    customer_cols = ("customer_id", "full_name", "email", "credit_score")
    joined = left_join_salting_nulls(
        lookups, customers, ["cpf"], spread_by="request_id"
    )
    enriched_lookups = materialize(
        joined.select(
            *lookups.columns,
            *(
                when(exists_at_request_time(), col(name)).alias(name)
                for name in customer_cols
            ),
        )
    )
    matched_lookups = enriched_lookups.filter(isnotnull("customer_id"))
    matched_proposals = materialize(
        proposals.join(
            matched_lookups.select("customer_id").distinct(), "customer_id", "semi"
        ).select(
            "proposal_id",
            "customer_id",
            "created_in",
            _approval_contribution().alias("opening"),
        )
    )
    events = matched_lookups.unionByName(
        _compute_total_deltas(matched_proposals, applied_changes),
        allowMissingColumns=True,
    )
    running_totals = {f"{name}_then": running_sum(name) for name in _TOTAL_COLUMNS}
    resolved_lookups = (
        with_window_measures(
            materialize(events),
            running_totals,
            _REQUEST_SORT_ORDER,
            per=["customer_id"],
        )
        .filter(isnotnull("cpf"))
        .select(
            *("request_id", "requested_at", "customer_id", "full_name", "cpf", "email"),
            "credit_score",
            *(null_to_zero(f"{name}_then").alias(name) for name in _TOTAL_COLUMNS),
        )
        .withColumn("total_credit", col("total_credit").cast(MONEY_TOTAL_TYPE))
    )
    return resolved_lookups.unionByName(
        enriched_lookups.filter(isnull("customer_id")), allowMissingColumns=True
    )


def _compute_total_deltas(
    proposals: DataFrame, applied_changes: DataFrame
) -> DataFrame:
    """Compute the change in a customer's totals caused by each request."""
    grouped_by_creation = proposals.groupBy(
        "customer_id", "created_in.requested_at", "created_in.request_id"
    )
    initial_contributions = proposals.select("proposal_id", "customer_id", "opening")
    transitions = with_window_measures(
        salted_join(
            applied_changes,
            initial_contributions,
            ["proposal_id"],
            spread_by="request_id",
        ),
        {"before": lag(_approval_contribution())},
        _REQUEST_SORT_ORDER,
        per=["proposal_id"],
        spread_like=applied_changes,
    )
    before = coalesce("before", "opening")
    after = _approval_contribution()
    deltas = (after[name] - before[name] for name in ("count", "credit"))
    return (
        grouped_by_creation.agg(
            count("*"), F.sum("opening.count"), F.sum("opening.credit")
        )
        .union(transitions.select("customer_id", *REQUEST_ORDER, lit(0), *deltas))
        .toDF("customer_id", *REQUEST_ORDER, *_TOTAL_COLUMNS)
    )


def _approval_contribution() -> Column:
    """Return a proposal's contribution to its customer's approved `count` and `credit`."""
    is_approved = has_status("APPROVED")
    credit = null_to_zero(when(is_approved, col("approved_amount")))
    return struct(is_approved.cast("int").alias("count"), credit.alias("credit"))
