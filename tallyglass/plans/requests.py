"""Helpers for the service request feed shared by the credit and stock services."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct

from tallyglass.operators.joins import prefilter_by_keys
from tallyglass.operators.mutations import filter_new_rows
from tallyglass.sources.exports import read_checked
from tallyglass.sources.store import Store

# Columns used by each operation, in addition to the request ID and timestamp.
OPERATION_COLUMNS = {
    "proposal.create": ("customer_id", "amount", "installment_count", "proposal_type"),
    "proposal.update": ("proposal_id", "expected_status", "new_status", "amount"),
    "customer.create": ("cpf", "full_name", "email"),
    "customer.lookup": ("cpf",),
    "inventory.update": ("product_id", "quantity"),
}

# Columns of a new proposal that are present in only some feeds.
OPTIONAL_PROPOSAL_COLUMNS = ("interest_rate", "service_id", "risk_score")

# Requests are applied in this order, regardless of arrival order.
REQUEST_ORDER = ("requested_at", "request_id")


def filter_by_operation(requests: DataFrame, operation: str) -> DataFrame:
    """Filter requests to one operation and select its columns. Duplicates are not removed."""
    filtered = requests.filter(col("operation") == operation)
    optional_cols = OPTIONAL_PROPOSAL_COLUMNS if operation == "proposal.create" else ()
    extra_cols = [name for name in optional_cols if name in requests.columns]
    return filtered.select(
        "request_id", "requested_at", *OPERATION_COLUMNS[operation], *extra_cols
    )


def sequence_key(time_col: str = "requested_at") -> Column:
    """Return a sortable struct that gives a request's position in processing order."""
    return struct(col(time_col).alias("requested_at"), "request_id")


def ensure_creation_sequence(df: DataFrame) -> DataFrame:
    """Add a null `created_in` column if it is missing.

    It holds the sequence key of the request that created the row, or null for pre-existing rows.
    """
    if "created_in" in df.columns:
        return df
    null_sequence_key = lit(None).cast(
        "struct<requested_at timestamp, request_id bigint>"
    )
    return df.withColumn("created_in", null_sequence_key)


def exists_at_request_time() -> Column:
    """Return whether the row joined to a request was created before it in processing order."""
    return isnull("created_in") | (col("created_in") < sequence_key())


def read_requests(spark: SparkSession, source: str, operation: str) -> DataFrame:
    """Read the exported requests for one operation."""
    return filter_by_operation(
        read_checked(spark, source, "service_requests"), operation
    )


def select_unprocessed(requests: DataFrame, store: Store, log_table: str) -> DataFrame:
    """Deduplicate requests and exclude those already recorded in the store's `log_table`."""
    if log_table not in store.tables:
        return requests.distinct()
    processed = prefilter_by_keys(store.read(log_table), requests, "request_id")
    return filter_new_rows(requests.distinct(), processed, ["request_id"])
