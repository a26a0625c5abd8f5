"""Read-only report entry points for the credit tables in `source`.

Extra keyword options are forwarded to the function that builds the report and documented there.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyglass.clock import EXPORT_TIME
from tallyglass.operators.constraints import check_constraints
from tallyglass.plans.credit import customers, listings, portfolio, updates
from tallyglass.plans.credit.services import ANALYSES, CUSTOMERS, PROPOSALS
from tallyglass.sources.tables import read_tables


def risk_distribution(
    spark: SparkSession, source: str, *, as_of: datetime = EXPORT_TIME, days: int = 30
) -> DataFrame:
    """Return the main risk report: recent volume, score and amounts by product and status."""
    tables = read_tables(spark, source, PROPOSALS, ANALYSES)
    return portfolio.risk_distribution(*tables, as_of=as_of, days=days)


def product_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compare credit products by approval rate, amounts and analysis time."""
    return portfolio.product_performance(
        *read_tables(spark, source, PROPOSALS, ANALYSES)
    )


def daily_report(
    spark: SparkSession, source: str, *, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Summarize the last day's proposals by product and status."""
    return portfolio.build_daily_report(
        *read_tables(spark, source, PROPOSALS), as_of=as_of
    )


def daily_report_detailed(
    spark: SparkSession, source: str, *, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the daily report with amounts, credit scores and distinct customer counts."""
    tables = read_tables(spark, source, PROPOSALS, CUSTOMERS, ANALYSES)
    return portfolio.daily_report_detailed(*tables, as_of=as_of)


def hourly_volume(
    spark: SparkSession, source: str, *, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Summarize the last 24 hours' proposals by hour of day."""
    return portfolio.hourly_volume(*read_tables(spark, source, PROPOSALS), as_of=as_of)


def status_board(spark: SparkSession, source: str) -> DataFrame:
    """Return the operations dashboard: row counts, proposals per status and decision rates."""
    return portfolio.build_status_overview(
        *read_tables(spark, source, CUSTOMERS, PROPOSALS, ANALYSES)
    )


def portfolio_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count customers, proposals, pending and approved proposals, and analyses."""
    return portfolio.portfolio_summary(
        *read_tables(spark, source, CUSTOMERS, PROPOSALS, ANALYSES)
    )


def status_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and percentage of proposals in each status."""
    return portfolio.status_distribution(*read_tables(spark, source, PROPOSALS))


def approval_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Count approvals and rejections for each credit product."""
    return portfolio.approval_by_type(*read_tables(spark, source, PROPOSALS))


def analysis_times(spark: SparkSession, source: str) -> DataFrame:
    """Compare analysis types by processing time and approval percentage."""
    return portfolio.analysis_times(*read_tables(spark, source, ANALYSES))


def risk_by_service(
    spark: SparkSession, source: str, *, as_of: datetime = EXPORT_TIME, days: int = 30
) -> DataFrame:
    """Summarize recent proposals by catalog product and status, using their own `risk_score`."""
    return portfolio.risk_by_service(
        *read_tables(spark, source, PROPOSALS), as_of=as_of, days=days
    )


def service_catalog_performance(
    spark: SparkSession,
    source: str,
    *,
    catalog: Sequence[portfolio.Product] = portfolio.CATALOG
) -> DataFrame:
    """Return approvals by catalog product, including products with no proposals."""
    tables = read_tables(spark, source, PROPOSALS)
    return portfolio.service_catalog_performance(*tables, catalog=catalog)


def distinct_applicants_estimate(
    spark: SparkSession, source: str, **options
) -> DataFrame:
    """Estimate distinct applicants per product and day over a trailing 30-day window."""
    return portfolio.estimate_distinct_applicants(
        *read_tables(spark, source, PROPOSALS), **options
    )


def customer_credit_summary(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return proposal counts and approved credit per customer, optionally for tax ids `cpfs`."""
    return customers.get_credit_summary(
        *read_tables(spark, source, CUSTOMERS, PROPOSALS), **options
    )


def customer_credit_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer's proposal counts and approved credit for each tax id lookup request.

    If `source` is a store, its current tables are queried with the requests from the exports it
    was loaded from.
    """
    tables = read_tables(spark, source, "service_requests", CUSTOMERS, PROPOSALS)
    return customers.lookup_credit_summaries(*tables)


def customer_history(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return proposal counts and latest proposal per customer, optionally for tax ids `cpfs`."""
    return customers.get_proposal_history(
        *read_tables(spark, source, CUSTOMERS, PROPOSALS), **options
    )


def customer_proposal_stats(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return the proposal count, mean amount and latest proposal of each high-scoring customer."""
    return customers.get_proposal_stats(
        *read_tables(spark, source, CUSTOMERS, PROPOSALS), **options
    )


def score_bands(spark: SparkSession, source: str) -> DataFrame:
    """Summarize customers and their proposals by credit score band."""
    return customers.summarize_by_score_band(
        *read_tables(spark, source, CUSTOMERS, PROPOSALS)
    )


def proposal_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Return each proposal with its per-customer running total, recency and previous amount."""
    return customers.build_proposal_timeline(*read_tables(spark, source, PROPOSALS))


def proposals_by_status(spark: SparkSession, source: str, **options) -> DataFrame:
    """List the 100 most recent proposals in each working status."""
    return listings.by_status(
        *read_tables(spark, source, PROPOSALS, CUSTOMERS), **options
    )


def recent_proposals(spark: SparkSession, source: str, **options) -> DataFrame:
    """List the five most recent proposals, formatted for the operations dashboard."""
    return listings.list_recent(*read_tables(spark, source, PROPOSALS), **options)


def pending_queue(spark: SparkSession, source: str) -> DataFrame:
    """List all pending proposals in the order the approval service processes them."""
    return listings.list_pending_queue(
        *read_tables(spark, source, PROPOSALS, CUSTOMERS)
    )


def large_approved(spark: SparkSession, source: str, **options) -> DataFrame:
    """List all approved proposals above an amount threshold."""
    return listings.large_approved(*read_tables(spark, source, PROPOSALS), **options)


def cross_totals(spark: SparkSession, source: str, **options) -> DataFrame:
    """Sum the requested amounts over the cross join of proposals and selected customers."""
    return listings.compute_cross_join_totals(
        *read_tables(spark, source, PROPOSALS, CUSTOMERS), **options
    )


def prime_pairs(spark: SparkSession, source: str, **options) -> DataFrame:
    """List the first 100 pairs of top-scoring customers and the largest analyzed proposals."""
    tables = read_tables(spark, source, CUSTOMERS, PROPOSALS, ANALYSES)
    return listings.list_top_customer_pairs(*tables, **options)


def math_hash_scan(spark: SparkSession, source: str, **options) -> DataFrame:
    """Compute roots and logarithms of the proposal ids selected by hash prefix."""
    return listings.scan_by_hash_prefix(
        *read_tables(spark, source, PROPOSALS), **options
    )


def change_documents(spark: SparkSession, source: str) -> DataFrame:
    """Validate the requests' JSON audit documents and extract their main fields."""
    return updates.parse_change_documents(
        *read_tables(spark, source, "service_requests")
    )


def constraint_violations(
    spark: SparkSession,
    source: str,
    *,
    tables: Sequence[str] = (CUSTOMERS, PROPOSALS, ANALYSES)
) -> DataFrame:
    """Count rows violating each key, not-null, length, foreign key or allowed-values constraint."""
    return check_constraints(dict(zip(tables, read_tables(spark, source, *tables))))
