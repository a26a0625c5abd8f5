"""Portfolio-level credit reports: risk, products, volumes and the operations dashboard."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from tallyglass.functions.constants import create_literal_df
from tallyglass.functions.numbers import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    PERCENT_TYPE,
    mean,
    null_to_zero,
    ratio,
    rounded_percent,
    rounded_ratio,
    truncated_mean,
    truncated_ratio,
)
from tallyglass.functions.times import DAY, utc_date, utc_hour, within_last
from tallyglass.operators.sorting import sorted_summary
from tallyglass.plans.credit.terms import WORKING_STATUSES, count_status, has_status

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_PRECISION = 14


@dataclass(frozen=True)
class Product:
    """An entry in the product catalog."""

    service_id: int
    service_name: str


# The lender's product catalog.
CATALOG = (
    Product(1, "Personal Loan"),
    Product(2, "Credit Card"),
    Product(3, "Payroll Loan"),
    Product(4, "Home Equity"),
    Product(5, "Vehicle Financing"),
)


def risk_distribution(
    proposals: DataFrame, analyses: DataFrame, *, as_of: datetime, days: int = 30
) -> DataFrame:
    """Return volume, mean analysis score and amounts of recent proposals by product and status.

    A proposal is counted once per analysis, or once if it has none.
    """
    recent_proposals = proposals.filter(within_last("created_at", days * DAY, as_of))
    total_approved = _weighted_sum(when(has_status("APPROVED"), col("approved_amount")))
    return (
        _with_analysis_weights(recent_proposals, analyses, "score")
        .groupBy("proposal_type", "status")
        .agg(
            F.sum("weight").alias("proposal_count"),
            _analysis_mean("score").alias("avg_risk_score"),
            _weighted_mean_amount("requested_amount").alias("avg_amount"),
            null_to_zero(total_approved).cast(MONEY_TOTAL_TYPE).alias("total_approved"),
        )
        .transform(sorted_summary, asc_nulls_last("proposal_type"), "status")
    )


def product_performance(proposals: DataFrame, analyses: DataFrame) -> DataFrame:
    """Return approval rate, mean amounts and mean analysis time by product, highest rate first.

    A proposal is counted once per analysis, or once if it has none.
    """
    approved_count = null_to_zero(F.sum(when(has_status("APPROVED"), col("weight"))))
    return (
        _with_analysis_weights(proposals, analyses, "processing_time_ms")
        .groupBy("proposal_type")
        .agg(
            F.sum("weight").alias("total_proposals"),
            approved_count.alias("approved_count"),
            rounded_percent(approved_count, F.sum("weight"))
            .cast(PERCENT_TYPE)
            .alias("approval_rate"),
            _weighted_mean_amount("requested_amount").alias("avg_requested"),
            _weighted_mean_amount("approved_amount").alias("avg_approved"),
            _analysis_mean("processing_time_ms").alias("avg_processing_ms"),
        )
        .transform(
            sorted_summary, desc("approval_rate"), asc_nulls_last("proposal_type")
        )
    )


def build_daily_report(proposals: DataFrame, *, as_of: datetime) -> DataFrame:
    """Return the count and mean amount of the last day's proposals by product and status."""
    recent_proposals = proposals.filter(within_last("created_at", DAY, as_of))
    return recent_proposals.groupBy("proposal_type", "status").agg(*volume_aggregates())


def daily_report_detailed(
    proposals: DataFrame, customers: DataFrame, analyses: DataFrame, *, as_of: datetime
) -> DataFrame:
    """Summarize the last day's proposals with amounts, credit scores and distinct customers.

    Proposals without a matching customer are excluded. A proposal is counted once per analysis,
    or once if it has none. Pre-aggregating by customer gives an exact distinct count and avoids
    join skew from high-volume customers.
    """
    recent_proposals = proposals.filter(within_last("created_at", DAY, as_of))
    by_customer = (
        _with_analysis_weights(recent_proposals, analyses)
        .groupBy("proposal_type", "status", "customer_id")
        .agg(
            F.sum("weight").alias("weight"),
            _weighted_sum(col("requested_amount")).alias("amount"),
        )
    )
    avg_score = truncated_ratio(
        _weighted_sum(col("credit_score")), _weighted_count("credit_score")
    )
    return (
        by_customer.join(customers.select("customer_id", "credit_score"), "customer_id")
        .groupBy("proposal_type", "status")
        .agg(
            F.sum("weight").alias("total"),
            ratio(F.sum("amount"), F.sum("weight")).alias("avg_amount"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("total_amount"),
            avg_score.cast("int").alias("avg_credit_score"),
            count("*").alias("unique_customers"),
        )
        .orderBy(desc("total"), asc_nulls_last("proposal_type"), "status")
    )


def hourly_volume(proposals: DataFrame, *, as_of: datetime) -> DataFrame:
    """Return the count and mean amount of the last 24 hours' proposals by UTC hour of day."""
    return (
        proposals.filter(within_last("created_at", DAY, as_of))
        .groupBy(utc_hour("created_at").alias("hour_of_day"))
        .agg(*volume_aggregates())
        .orderBy("hour_of_day")
    )


def volume_aggregates() -> list[Column]:
    """Return aggregate expressions for the proposal count and unrounded mean amount."""
    return [count("*").alias("total"), mean("requested_amount").alias("avg_amount")]


def build_status_overview(
    customers: DataFrame, proposals: DataFrame, analyses: DataFrame
) -> DataFrame:
    """Return one row of table row counts, proposal counts per working status, and decision rates.

    The rate denominator includes only pending, approved and rejected proposals.
    """
    counts = proposals.agg(
        count("*").alias("total_proposals"),
        *(count_status(status).alias(status.lower()) for status in WORKING_STATUSES),
    )
    denominator = col("pending") + col("approved") + col("rejected")
    return counts.select(
        customers.agg(count("*")).scalar().alias("total_customers"),
        "total_proposals",
        analyses.agg(count("*")).scalar().alias("total_analyses"),
        *map(str.lower, WORKING_STATUSES),
        ratio(col("approved") * 100, denominator).alias("approval_rate"),
        ratio(col("rejected") * 100, denominator).alias("rejection_rate"),
        ratio(col("pending") * 100, denominator).alias("pending_rate"),
    )


def portfolio_summary(
    customers: DataFrame, proposals: DataFrame, analyses: DataFrame
) -> DataFrame:
    """Return the main portfolio totals, unpivoted to five rows of `metric` and `value`."""
    totals = build_status_overview(customers, proposals, analyses).select(
        col("total_customers").alias("customers"),
        col("total_proposals").alias("proposals"),
        "pending",
        "approved",
        col("total_analyses").alias("analyses"),
    )
    return totals.unpivot([], totals.columns, "metric", "value")


def status_distribution(proposals: DataFrame) -> DataFrame:
    """Return the count and percentage of proposals in each status, highest count first."""
    counts = proposals.groupBy("status").agg(count("*").alias("total"))
    return (
        counts.withColumn("overall", counts.agg(F.sum("total")).scalar())
        .select(
            "status",
            "total",
            rounded_percent("total", "overall").cast(PERCENT_TYPE).alias("percent"),
        )
        .orderBy(desc("total"), "status")
    )


def approval_by_type(proposals: DataFrame) -> DataFrame:
    """Return total, approved and rejected counts and approval rate by product, largest first."""
    return (
        proposals.groupBy("proposal_type")
        .agg(
            count("*").alias("total"),
            count_status("APPROVED").alias("approved"),
            count_status("REJECTED").alias("rejected"),
        )
        .withColumn(
            "approval_rate", rounded_percent("approved", "total").cast(PERCENT_TYPE)
        )
        .orderBy(desc("total"), asc_nulls_last("proposal_type"))
    )


def analysis_times(analyses: DataFrame) -> DataFrame:
    """Return processing times and the percentage of APPROVE recommendations by analysis type."""
    approval_count = count_if(col("recommendation") == "APPROVE")
    return (
        analyses.groupBy("analysis_type")
        .agg(
            count("*").alias("total"),
            truncated_mean("processing_time_ms").alias("avg_ms"),
            F.min("processing_time_ms").alias("min_ms"),
            F.max("processing_time_ms").alias("max_ms"),
            ratio(approval_count * 100, count("*")).alias("approve_pct"),
        )
        .orderBy(desc("total"), asc_nulls_last("analysis_type"))
    )


def risk_by_service(
    proposals: DataFrame, *, as_of: datetime, days: int = 30
) -> DataFrame:
    """Summarize recent proposals by catalog product and status, using their own `risk_score`."""
    approved_amount = when(has_status("APPROVED"), col("approved_amount")).otherwise(0)
    return (
        proposals.filter(within_last("created_at", days * DAY, as_of))
        .groupBy("service_id", "status")
        .agg(
            count("*").alias("proposal_count"),
            truncated_mean("risk_score").alias("avg_risk_score"),
            mean("requested_amount").alias("avg_amount"),
            F.sum(approved_amount).cast(MONEY_TOTAL_TYPE).alias("total_approved"),
        )
        .orderBy(asc_nulls_first("service_id"), "status")
    )


def service_catalog_performance(
    proposals: DataFrame, *, catalog: Sequence[Product] = CATALOG
) -> DataFrame:
    """Return approvals and mean amounts by catalog product, including those with no proposals."""
    service_stats = proposals.groupBy("service_id").agg(
        count("*").alias("total_proposals"),
        count_status("APPROVED").alias("approved_count"),
        mean("requested_amount").alias("avg_requested"),
        mean("approved_amount").alias("avg_approved"),
    )
    approval_rate = rounded_percent("approved_count", "total_proposals")
    return (
        create_literal_df(
            proposals.sparkSession, catalog, "service_id int, service_name string"
        )
        .join(service_stats, "service_id", "left")
        .select(
            "service_id",
            "service_name",
            null_to_zero("total_proposals").alias("total_proposals"),
            null_to_zero("approved_count").alias("approved_count"),
            null_to_zero(approval_rate).cast(PERCENT_TYPE).alias("approval_rate"),
            "avg_requested",
            "avg_approved",
        )
        .orderBy(desc("approval_rate"), "service_id")
    )


def estimate_distinct_applicants(proposals: DataFrame, *, days: int = 30) -> DataFrame:
    """Return rolling proposal and distinct applicant counts for each product and day with data.

    Applicant counts are approximate. Each day is aggregated into one HyperLogLog sketch per
    product, so sketches rather than proposals are exploded across the trailing window of `days`.
    """
    daily_sketches = (
        proposals.filter(isnotnull("created_at"))
        .groupBy("proposal_type", utc_date("created_at").alias("filed_on"))
        .agg(
            count("*").alias("filed"),
            hll_sketch_agg("customer_id", _SKETCH_PRECISION).alias("sketch"),
        )
    )
    approx_applicants = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy("proposal_type", date_add("filed_on", "age").alias("day"))
        .agg(
            F.min("age").alias("age"),
            F.sum("filed").alias("proposal_count"),
            least(approx_applicants, F.sum("filed")).alias("applicants"),
        )
        .filter(col("age") == 0)
        .drop("age")
    )


def _with_analysis_weights(
    proposals: DataFrame, analyses: DataFrame, *measure_cols: str
) -> DataFrame:
    """Add a `weight` (analysis count, at least 1) and the sum and count of each measure column.

    Analyses are aggregated per proposal before the join to avoid fan-out.
    """
    analysis_stats = analyses.groupBy("proposal_id").agg(
        count("*").alias("weight"),
        *(F.sum(col_name).alias(f"{col_name}_sum") for col_name in measure_cols),
        *(count(col_name).alias(f"{col_name}_count") for col_name in measure_cols),
    )
    joined_df = proposals.join(analysis_stats, "proposal_id", "left")
    return joined_df.withColumn("weight", coalesce("weight", lit(1)))


def _analysis_mean(col_name: str) -> Column:
    return rounded_ratio(F.sum(f"{col_name}_sum"), F.sum(f"{col_name}_count"), 0).cast(
        "int"
    )


def _weighted_sum(value: Column) -> Column:
    return F.sum(value * col("weight"))


def _weighted_count(col_name: str) -> Column:
    return F.sum(when(isnotnull(col_name), col("weight")))


def _weighted_mean_amount(col_name: str) -> Column:
    return rounded_ratio(
        _weighted_sum(col(col_name)), _weighted_count(col_name), 2
    ).cast(MONEY_TYPE)
