"""Validate customer and proposal creation requests and assign IDs to the new rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from tallyglass.functions.numbers import parse_money
from tallyglass.operators.constraints import exceeds_max_length
from tallyglass.operators.joins import left_join_salting_nulls
from tallyglass.operators.mutations import conform_to_schema, assign_ids
from tallyglass.operators.sorting import asc
from tallyglass.plans.requests import (
    OPTIONAL_PROPOSAL_COLUMNS,
    REQUEST_ORDER,
    exists_at_request_time,
    ensure_creation_sequence,
)

INTAKE_SERVICE = "proposal-service"

_REQUEST_SORT_ORDER = tuple(map(asc, REQUEST_ORDER))
_AUDITED_ENTITY = "PROPOSAL"
_AUDITED_ACTION = "CREATE"


def validate_registrations(requests: DataFrame) -> DataFrame:
    """Each `customer.create` request with whether it is `valid` for the customer table."""
    is_too_long = exceeds_max_length("credit_customers", ["cpf", "full_name", "email"])
    return requests.withColumn(
        "valid", isnotnull("cpf") & isnotnull("full_name") & ~is_too_long
    )


def select_new_registrations(
    validated_requests: DataFrame, customers: DataFrame, last_id: Column
) -> DataFrame:
    """Return the earliest valid request for each new tax ID, with an assigned `customer_id`."""
    earliest_request = F.min(struct(*REQUEST_ORDER, "full_name", "email"))
    new_registrations = (
        validated_requests.filter("valid")
        .groupBy("cpf")
        .agg(earliest_request.alias("first"))
        .select("cpf", "first.*")
        .join(customers.select("cpf", lit(True).alias("stored")), "cpf", "left")
        .filter(isnull("stored"))
        .drop("stored")
    )
    return assign_ids(
        new_registrations,
        "customer_id",
        _REQUEST_SORT_ORDER,
        after=last_id,
        spread_like=validated_requests,
    )


def build_customer_rows(new_registrations: DataFrame) -> DataFrame:
    """Convert new registrations to the customer table schema."""
    timestamp_columns = dict.fromkeys(("created_at", "updated_at"), col("requested_at"))
    return conform_to_schema(
        new_registrations.withColumns(timestamp_columns), "credit_customers"
    )


def get_registration_outcomes(
    validated_requests: DataFrame, new_registrations: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each request's outcome and, if it is valid, the `customer_id` for its tax ID."""
    customers_by_cpf = (
        customers.groupBy("cpf")
        .agg(F.min("customer_id").alias("customer_id"))
        .withColumn("created_by", lit(None).cast("bigint"))
        .union(new_registrations.select("cpf", "customer_id", "request_id"))
    )
    outcome = (
        when(~col("valid"), "invalid")
        .when(isnull("created_by"), "exists")
        .when(col("created_by") == col("request_id"), "inserted")
        .otherwise("repeat")
    )
    distinct_requests = validated_requests.select(
        "request_id", "cpf", "valid"
    ).distinct()
    return left_join_salting_nulls(
        distinct_requests, customers_by_cpf, ["cpf"], spread_by="request_id"
    ).select(
        "request_id",
        "cpf",
        outcome.alias("outcome"),
        when(col("valid"), col("customer_id")).alias("customer_id"),
    )


def get_intake_outcomes(
    requests: DataFrame,
    customers: DataFrame,
    last_id: Column,
    *,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """What becomes of each distinct `proposal.create` request, with an id for those `created`.

    If the requests have an interest rate, a catalog product or a risk score, those are kept.
    """
    customer_lookup = ensure_creation_sequence(customers).select(
        "customer_id", "created_in", lit(True).alias("known")
    )
    outcome = (
        when(isnull("requested_amount"), "bad_amount")
        .when(exceeds_max_length("credit_proposals", ["proposal_type"]), "bad_type")
        .when(isnull("known") | ~exists_at_request_time(), "unknown_customer")
        .otherwise("created")
    )
    validated_requests = (
        left_join_salting_nulls(
            requests, customer_lookup, ["customer_id"], spread_by="request_id"
        )
        .withColumn("requested_amount", parse_money("amount"))
        .withColumn("outcome", outcome)
    )
    is_created = col("outcome") == "created"
    return assign_ids(
        validated_requests,
        "proposal_id",
        _REQUEST_SORT_ORDER,
        after=last_id,
        where=is_created,
        spread_like=spread_like,
    ).select(
        "request_id",
        "outcome",
        "proposal_id",
        "customer_id",
        "requested_amount",
        "installment_count",
        "proposal_type",
        when(is_created, "PENDING").alias("status"),
        col("requested_at").alias("created_at"),
        col("amount").alias("amount_as_typed"),
        *(name for name in OPTIONAL_PROPOSAL_COLUMNS if name in requests.columns),
    )


def build_proposal_rows(new_proposals: DataFrame) -> DataFrame:
    """Convert requests with the `created` outcome to the proposal table schema."""
    return conform_to_schema(
        new_proposals.withColumn("updated_at", col("created_at")), "credit_proposals"
    )


def build_audit_rows(
    new_proposals: DataFrame, last_id: Column, service: str
) -> DataFrame:
    """Build one audit row per new proposal. Log IDs are contiguous because proposal IDs are."""
    min_proposal_id = new_proposals.agg(F.min("proposal_id")).scalar()
    log_id = col("proposal_id") - min_proposal_id + last_id + 1
    audit_entries = new_proposals.select(
        log_id.alias("log_id"),
        lit(_AUDITED_ENTITY).alias("entity_type"),
        col("proposal_id").alias("entity_id"),
        lit(_AUDITED_ACTION).alias("action"),
        lit(service).alias("user_service"),
        "created_at",
    )
    return conform_to_schema(audit_entries, "audit_log")


def is_creation_entry() -> Column:
    """Return a predicate matching audit rows that record the creation of a proposal."""
    return (col("entity_type") == _AUDITED_ENTITY) & (col("action") == _AUDITED_ACTION)
