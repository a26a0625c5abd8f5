"""Synthetic credit tables of any size. Rows are derived deterministically from their ids."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyglass.functions.draws import round_robin_value
from tallyglass.functions.text import zero_pad
from tallyglass.functions.times import MINUTE, instant, to_micros, utc_date
from tallyglass.operators.mutations import conform_to_schema, assign_ids
from tallyglass.operators.sorting import asc
from tallyglass.schemas import ANALYSIS_TYPES, PROPOSAL_STATUSES, PROPOSAL_TYPES

# Of every ten proposals, five cycle through PROPOSAL_STATUSES and the other five are approved.
_STATUS_CYCLE = PROPOSAL_STATUSES + ("APPROVED",) * 5
_APPROVED_AMOUNT_RATIO = Decimal("0.9")
_HISTORY_MINUTES = 43_200


def generate_customers(
    spark: SparkSession, count: int, *, as_of: datetime
) -> DataFrame:
    """Generate customers with ids 1 to `count`."""
    row_id = col("id")
    age_in_months = ((20 + row_id % 40) * 12).cast("int")
    df = spark.range(1, count + 1).select(
        row_id.alias("customer_id"),
        zero_pad(row_id, 11).alias("cpf"),
        concat(lit("Cliente "), row_id).alias("full_name"),
        concat(lit("cliente"), row_id, lit("@example.com")).alias("email"),
        concat(lit("11"), zero_pad(row_id, 9)).alias("phone"),
        add_months(utc_date(instant(as_of)), -age_in_months).alias("birth_date"),
        (300 + row_id % 600).alias("credit_score"),
        (1500 + row_id % 15_000).alias("monthly_income"),
    )
    return conform_to_schema(df, "credit_customers", as_of=as_of)


def generate_proposals(
    spark: SparkSession,
    count: int,
    customer_count: int,
    *,
    as_of: datetime,
    engine: str = "postgres",
) -> DataFrame:
    """Generate proposals 1 to `count`, spread across customers and the 30 days before `as_of`.

    The approved amount depends on `engine`. 'postgres' approves 90% of the requested amount and
    leaves it null for one in seven approvals; 'sqlserver' approves the first 1000 of the amount
    in full and 90% of the remainder.
    """
    row_id = col("id")
    amount_offset = row_id % 50_000
    status = round_robin_value(_STATUS_CYCLE, row_id)
    approved_amount_by_engine = {
        "postgres": when(
            row_id % 10 != 9, (1000 + amount_offset) * lit(_APPROVED_AMOUNT_RATIO)
        ),
        "sqlserver": 1000 + amount_offset * lit(_APPROVED_AMOUNT_RATIO),
    }
    is_approved = status.isin("APPROVED", "DISBURSED")
    df = spark.range(1, count + 1).select(
        row_id.alias("proposal_id"),
        (1 + row_id % max(customer_count, 1)).alias("customer_id"),
        (1000 + amount_offset).alias("requested_amount"),
        when(is_approved, approved_amount_by_engine[engine]).alias("approved_amount"),
        (lit(Decimal("2.5")) + row_id % 5).alias("interest_rate"),
        (12 * (1 + row_id % 4)).alias("installment_count"),
        status.alias("status"),
        round_robin_value(PROPOSAL_TYPES, row_id).alias("proposal_type"),
        _timestamp_before(as_of, row_id).alias("created_at"),
    )
    return conform_to_schema(df, "credit_proposals", as_of=as_of)


def generate_analyses(proposals: DataFrame, *, as_of: datetime) -> DataFrame:
    """Generate one analysis per non-pending proposal, assigning ids in proposal id order."""
    proposal_id = col("proposal_id")
    score_offset = pmod(proposal_id, 400)
    risk_level = (
        when(score_offset < 100, "CRITICAL")
        .when(score_offset < 200, "HIGH")
        .when(score_offset < 300, "MEDIUM")
        .otherwise("LOW")
    )
    recommendation = (
        when(score_offset < 150, "REJECT")
        .when(score_offset < 200, "MANUAL_REVIEW")
        .otherwise("APPROVE")
    )
    non_pending_df = proposals.filter(
        col("status").isin(*PROPOSAL_STATUSES[1:])
    ).select(proposal_id)
    df = assign_ids(non_pending_df, "analysis_id", [asc("proposal_id")]).select(
        "analysis_id",
        "proposal_id",
        round_robin_value(ANALYSIS_TYPES, proposal_id).alias("analysis_type"),
        (400 + score_offset).alias("score"),
        risk_level.alias("risk_level"),
        recommendation.alias("recommendation"),
        (50 + pmod(proposal_id, 2000)).alias("processing_time_ms"),
        _timestamp_before(as_of, proposal_id).alias("created_at"),
    )
    return conform_to_schema(df, "credit_analysis")


def _timestamp_before(as_of: datetime, row_id: Column) -> Column:
    offset_micros = pmod(row_id, _HISTORY_MINUTES) * to_micros(MINUTE)
    return timestamp_micros(unix_micros(instant(as_of)) - offset_micros)
