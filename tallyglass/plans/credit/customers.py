"""Customer-level reports.

Proposals can be skewed because a single broker may submit a large share of them, so they are
pre-aggregated to one row per customer before joining to the customer table.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, get, lit, when

from tallyglass.functions.numbers import MONEY_TOTAL_TYPE, ratio
from tallyglass.operators.sorting import asc
from tallyglass.operators.windows import (
    with_window_measures,
    reverse_row_number,
    lag,
    running_sum_with_ties,
)
from tallyglass.plans.credit.terms import count_status, has_status
from tallyglass.plans.requests import filter_by_operation

# Score band labels in ascending order, and the inclusive lower bound of each band after the first.
SCORE_BANDS = ("<400", "400-599", "600-699", "700-799", "800+")
SCORE_BAND_LIMITS = (400, 600, 700, 800)


def get_credit_summary(
    customers: DataFrame, proposals: DataFrame, *, cpfs: Collection[str] | None = None
) -> DataFrame:
    """Return the proposal count, approval count and total approved credit per customer.

    If `cpfs` is given, only customers with those tax IDs are included.
    """
    return _build_credit_summary(*_filter_by_cpfs(customers, proposals, cpfs))


def lookup_credit_summaries(
    requests: DataFrame, customers: DataFrame, proposals: DataFrame
) -> DataFrame:
    """Return the credit summary for each lookup request whose tax ID matches a customer.

    Both tables are filtered to the requested customers before aggregation.
    """
    lookups = filter_by_operation(requests, "customer.lookup").select(
        "request_id", "cpf"
    )
    matched_customers = customers.join(lookups.select("cpf").distinct(), "cpf", "semi")
    matched_proposals = proposals.join(matched_customers, "customer_id", "semi")
    return _build_credit_summary(
        lookups.distinct().join(customers, "cpf"), matched_proposals, "request_id"
    )


def get_proposal_history(
    customers: DataFrame, proposals: DataFrame, *, cpfs: Collection[str] | None = None
) -> DataFrame:
    """Return the proposal count, approval count and latest proposal time per customer.

    If `cpfs` is given, only customers with those tax IDs are included.
    """
    return _with_proposal_totals(*_filter_by_cpfs(customers, proposals, cpfs)).select(
        "customer_id",
        "full_name",
        "credit_score",
        "total_proposals",
        "approved_count",
        "last_proposal",
    )


def get_proposal_stats(
    customers: DataFrame, proposals: DataFrame, *, score_above: int = 700
) -> DataFrame:
    """Return the proposal count, mean amount and latest proposal time per high-scoring customer."""
    return (
        _with_proposal_totals(
            customers.filter(col("credit_score") > score_above), proposals
        )
        .select(
            "customer_id",
            "full_name",
            "total_proposals",
            ratio("total_requested", "total_proposals").alias("avg_amount"),
            "last_proposal",
        )
        .orderBy(desc("total_proposals"), "customer_id")
    )


def summarize_by_score_band(customers: DataFrame, proposals: DataFrame) -> DataFrame:
    """Aggregate customers and proposals by credit score band. Null scores go in the top band."""
    score = coalesce("credit_score", lit(SCORE_BAND_LIMITS[-1]))
    band_index = sum((score >= limit).cast("int") for limit in SCORE_BAND_LIMITS)
    return (
        _with_proposal_totals(customers, proposals)
        .groupBy(band_index.alias("band"))
        .agg(
            count("*").alias("total_customers"),
            F.sum("total_proposals").alias("total_proposals"),
            ratio(F.sum("total_requested"), F.sum("total_proposals")).alias(
                "avg_amount"
            ),
            F.sum("approved_count").alias("approved"),
        )
        .orderBy("band")
        .withColumn("band", get(lit(list(SCORE_BANDS)), "band"))
    )


def build_proposal_timeline(proposals: DataFrame) -> DataFrame:
    """Return each proposal with its per-customer running total, recency rank and previous amount.

    Proposals with the same timestamp share a running total. Null timestamps sort last.
    """
    timeline = with_window_measures(
        proposals.select(
            "proposal_id", "customer_id", "requested_amount", "status", "created_at"
        ),
        {
            "running_total": running_sum_with_ties("requested_amount"),
            "rn": reverse_row_number(),
            "prev_amount": lag("requested_amount"),
        },
        [asc("created_at"), asc("proposal_id")],
        per=["customer_id"],
    )
    total = col("running_total").cast(MONEY_TOTAL_TYPE)
    return timeline.withColumn("running_total", total).drop("created_at")


def _filter_by_cpfs(
    customers: DataFrame, proposals: DataFrame, cpfs: Collection[str] | None
) -> tuple[DataFrame, DataFrame]:
    """Filter customers and their proposals by tax ID, with predicate pushdown to both scans."""
    if cpfs is None:
        return customers, proposals
    customers = customers.filter(col("cpf").isin(*cpfs))
    # Tax IDs are unique, so this collects at most len(cpfs) rows to the driver.
    customer_ids = [
        row.customer_id for row in customers.select("customer_id").collect()
    ]
    return customers, proposals.filter(col("customer_id").isin(customer_ids))


def _build_credit_summary(
    customers: DataFrame, proposals: DataFrame, *leading_cols: str
) -> DataFrame:
    return _with_proposal_totals(customers, proposals).selectExpr(
        *leading_cols,
        "customer_id",
        "full_name",
        "cpf",
        "email",
        "credit_score",
        "total_proposals",
        "approved_count",
        f"CAST(coalesce(total_credit, 0) AS {MONEY_TOTAL_TYPE}) AS total_credit",
    )


def _with_proposal_totals(customers: DataFrame, proposals: DataFrame) -> DataFrame:
    totals = proposals.groupBy("customer_id").agg(
        count("*").alias("total_proposals"),
        count_status("APPROVED").alias("approved_count"),
        F.sum("requested_amount").alias("total_requested"),
        F.sum(when(has_status("APPROVED"), col("approved_amount"))).alias(
            "total_credit"
        ),
        F.max("created_at").alias("last_proposal"),
    )
    joined = customers.join(totals, "customer_id", "left")
    return joined.fillna(0, ["total_proposals", "approved_count"])
