"""Proposal-level listings and extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    format_number,
    greatest,
    lit,
    ln,
    md5,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from tallyglass.functions.numbers import mean
from tallyglass.functions.times import clock_text
from tallyglass.operators.sorting import asc, desc, top_k
from tallyglass.operators.windows import with_window_measures, row_number
from tallyglass.plans.credit.terms import WORKING_STATUSES, has_status

# The order in which the approval service processes proposals.
QUEUE_ORDER = (asc("created_at"), asc("proposal_id"))
_NEWEST_FIRST = (desc("created_at"), desc("proposal_id"))


def by_status(
    proposals: DataFrame,
    customers: DataFrame,
    *,
    statuses: Sequence[str] = WORKING_STATUSES,
    k: int = 100,
) -> DataFrame:
    """Return the latest `k` proposals per status that match a customer, with customer details."""
    enriched_proposals = proposals.filter(col("status").isin(*statuses)).join(
        customers.select("customer_id", "full_name", "credit_score"), "customer_id"
    )
    return top_k(enriched_proposals, _NEWEST_FIRST, k, per=["status"]).select(
        "status",
        "rank",
        "proposal_id",
        "customer_id",
        "requested_amount",
        "created_at",
        "full_name",
        "credit_score",
    )


def list_recent(proposals: DataFrame, *, k: int = 5) -> DataFrame:
    """Return the latest `k` proposals, formatting amount and time for the operations dashboard."""
    return top_k(proposals, _NEWEST_FIRST, k).select(
        "rank",
        "proposal_id",
        "status",
        format_number("requested_amount", 2).alias("amount_text"),
        clock_text("created_at").alias("time_text"),
    )


def list_pending_queue(proposals: DataFrame, customers: DataFrame) -> DataFrame:
    """Return all pending proposals with their queue position and customer details, if any."""
    pending = proposals.filter(has_status("PENDING"))
    queue = with_window_measures(pending, {"queue_position": row_number()}, QUEUE_ORDER)
    customer_columns = ("credit_score", "monthly_income", "cpf")
    return queue.join(
        customers.select("customer_id", *customer_columns), "customer_id", "left"
    ).select(
        "proposal_id",
        "queue_position",
        "customer_id",
        "requested_amount",
        "created_at",
        *customer_columns,
    )


def large_approved(proposals: DataFrame, *, amount_above: int = 10_000) -> DataFrame:
    """Return approved proposals whose requested amount exceeds `amount_above`."""
    return proposals.filter(
        has_status("APPROVED") & (col("requested_amount") > amount_above)
    )


def compute_cross_join_totals(
    proposals: DataFrame, customers: DataFrame, *, id_below: int = 100
) -> DataFrame:
    """Compute the count, mean and sum of amounts over proposals crossed with selected customers.

    The cross join is never materialized: each side is aggregated to one row and the results are
    multiplied.
    """
    customer_count = (
        customers.filter(col("customer_id") < id_below).agg(count("*")).scalar()
    )
    totals = proposals.agg(
        count("*").alias("proposals"),
        mean("requested_amount").alias("mean"),
        F.sum("requested_amount").alias("sum"),
    ).withColumn("customers", customer_count)
    total_amount = col("sum") * col("customers")
    has_customers = col("customers") > 0
    return totals.select(
        (col("proposals") * col("customers")).alias("pair_count"),
        when(has_customers, col("mean")).alias("avg_amount"),
        when(has_customers, total_amount).cast("decimal(38,2)").alias("total_amount"),
    )


def list_top_customer_pairs(
    customers: DataFrame,
    proposals: DataFrame,
    analyses: DataFrame,
    *,
    score_above: int = 800,
    amount_above: int = 40_000,
    k: int = 100,
) -> DataFrame:
    """Return the top `k` rows of large-proposal analyses crossed with high-scoring customers.

    Pairs are ordered by analysis and then by customer, so only the first `k` rows of each side are
    needed. To avoid a full cross join, each analysis is paired with only as many customers as
    still fit within the limit.
    """
    prime_customers = (
        customers.filter(col("credit_score") > score_above)
        .orderBy("customer_id")
        .limit(k)
        .agg(
            sort_array(collect_list(struct("customer_id", "full_name", "credit_score")))
        )
    )
    large_proposal_analyses = (
        proposals.filter(col("requested_amount") > amount_above)
        .select("proposal_id", "requested_amount", "status")
        .join(
            analyses.select("proposal_id", "analysis_id", "risk_level"), "proposal_id"
        )
    )
    top_analyses = top_k(
        large_proposal_analyses,
        [desc("requested_amount"), asc("proposal_id"), asc("analysis_id")],
        k,
    )
    paired_customers = F.slice(
        "prime", 1, greatest(k - col("taken"), lit(0)).cast("int")
    )
    return (
        top_analyses.withColumn("prime", prime_customers.scalar())
        .withColumn("taken", (col("rank") - 1).cast("bigint") * size("prime"))
        .select("*", posexplode(paired_customers).alias("place", "customer"))
        .select(
            (col("taken") + col("place") + 1).cast("int").alias("rank"),
            "customer.customer_id",
            "proposal_id",
            "analysis_id",
            "customer.full_name",
            "customer.credit_score",
            "requested_amount",
            "status",
            "risk_level",
        )
    )


def scan_by_hash_prefix(
    proposals: DataFrame, *, hash_starts_with: str = "a"
) -> DataFrame:
    """Compute square roots and logarithms for positive IDs whose MD5 hash has the given prefix."""
    proposal_id = col("proposal_id")
    return (
        proposals.filter(proposal_id > 0)
        .select(
            proposal_id.alias("i"),
            sqrt(proposal_id).alias("square_root"),
            ln(proposal_id.cast("double") + 1).alias("logarithm"),
            F.pow(proposal_id, 0.5).alias("half_power"),
            md5(proposal_id.cast("string")).alias("hash_md5"),
        )
        .filter(col("hash_md5").startswith(hash_starts_with))
    )
