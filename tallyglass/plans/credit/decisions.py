"""Decision rules for pending proposals, based on credit score, analysis score or risk score.

Decisions are independent, so one pass over the queue is equivalent to sequential processing.
"""

from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from tallyglass.functions.draws import seeded_randint
from tallyglass.functions.numbers import MONEY_TYPE
from tallyglass.functions.times import instant
from tallyglass.operators.mutations import conform_to_schema, assign_ids
from tallyglass.plans.credit.listings import QUEUE_ORDER
from tallyglass.plans.credit.terms import has_status

# Default score for customers missing from the customer table.
UNKNOWN_CUSTOMER_SCORE = 500


@dataclass(frozen=True)
class DecisionPolicy:
    """Score thresholds for rejecting, partially approving or fully approving a proposal.

    Scores below `reject_below` are rejected, and scores at or above `full_from` are approved in
    full. Scores in between are approved for `partial_share` of the requested amount.
    """

    reject_below: int
    full_from: int
    partial_share: Decimal = Decimal("0.8")

    def verdict(self, score: Column) -> dict[str, Column]:
        """Return the new `status` and `approved_amount` columns for a score."""
        requested_amount = col("requested_amount")
        approved_amount = when(score >= self.full_from, requested_amount).when(
            score >= self.reject_below,
            F.round(requested_amount * lit(self.partial_share), 2),
        )
        return {
            "status": when(score < self.reject_below, "REJECTED").otherwise("APPROVED"),
            "approved_amount": approved_amount.cast(MONEY_TYPE),
        }


# Thresholds for the customer's credit score and the proposal's risk score, respectively.
CREDIT_SCORE_POLICY = DecisionPolicy(reject_below=400, full_from=600)
RISK_SCORE_POLICY = DecisionPolicy(reject_below=300, full_from=601)


def decide_by_credit_score(
    proposals: DataFrame,
    customers: DataFrame,
    *,
    as_of: datetime,
    policy: DecisionPolicy = CREDIT_SCORE_POLICY,
    seed: int = 0,
) -> DataFrame:
    """Return the approval service's decision for each pending proposal (batch or streaming).

    A proposal stays pending if its customer exists but has a null score.
    """
    scores = customers.select("customer_id", "credit_score", lit(True).alias("known"))
    score = when(col("known"), col("credit_score")).otherwise(UNKNOWN_CUSTOMER_SCORE)
    return (
        proposals.filter(has_status("PENDING"))
        .join(scores, "customer_id", "left")
        .withColumn("score", score)
        .filter(isnotnull("score"))
        .withColumns(policy.verdict(col("score")))
        .select(
            "proposal_id",
            "created_at",
            "score",
            "status",
            "approved_amount",
            instant(as_of).alias("analyzed_at"),
            lit("approval-service").alias("analyzed_by"),
            _risk_level(low_above=700),
            col("status").alias("recommendation"),
            _random_processing_time(50, 500, seed),
        )
    )


def decide_by_analysis_score(
    proposals: DataFrame,
    customers: DataFrame,
    *,
    as_of: datetime,
    score: Column | str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the analysis service's decision for each pending proposal with a matching customer.

    `score` is a column or SQL expression over the proposal columns and the customer's
    `credit_score` and `monthly_income`. It defaults to a seeded random integer from 300 to 800.
    Proposals with a null score stay pending.
    """
    if score is None:
        score = seeded_randint("proposal_id", 300, 800, name="score", seed=seed)
    is_approved = col("score") > 600
    return (
        proposals.filter(has_status("PENDING"))
        .join(
            customers.select("customer_id", "credit_score", "monthly_income"),
            "customer_id",
        )
        .withColumn(
            "score", (expr(score) if isinstance(score, str) else score).cast("int")
        )
        .filter(isnotnull("score"))
        .select(
            "proposal_id",
            "created_at",
            "customer_id",
            "credit_score",
            "requested_amount",
            "approved_amount",
            "score",
            _risk_level(low_above=650),
            when(is_approved, "APPROVE").otherwise("REJECT").alias("recommendation"),
            when(is_approved, "APPROVED").otherwise("REJECTED").alias("status"),
            _random_processing_time(100, 500, seed),
            instant(as_of).alias("analyzed_at"),
        )
    )


def decide_by_risk_score(
    proposals: DataFrame, *, as_of: datetime, policy: DecisionPolicy = RISK_SCORE_POLICY
) -> DataFrame:
    """Apply `policy` to pending proposals with a non-null risk score and return the full rows."""
    scored = proposals.filter(has_status("PENDING") & isnotnull("risk_score"))
    return scored.withColumns(
        policy.verdict(col("risk_score")) | {"analyzed_at": instant(as_of)}
    )


def with_analysis_ids(
    decisions: DataFrame, last_id: Column, *, spread_like: DataFrame | None = None
) -> DataFrame:
    """Assign sequential analysis IDs to decisions in queue order, starting after `last_id`."""
    return assign_ids(
        decisions, "analysis_id", QUEUE_ORDER, after=last_id, spread_like=spread_like
    )


def build_analysis_rows(decisions: DataFrame) -> DataFrame:
    """Build one AUTO `credit_analysis` row per decision. Analysis IDs must already be assigned."""
    analysis_cols = {"analysis_type": lit("AUTO"), "created_at": col("analyzed_at")}
    return conform_to_schema(decisions.withColumns(analysis_cols), "credit_analysis")


def _risk_level(*, low_above: int, medium_above: int = 500) -> Column:
    score = col("score")
    level = (
        when(score > low_above, "LOW")
        .when(score > medium_above, "MEDIUM")
        .otherwise("HIGH")
    )
    return level.alias("risk_level")


def _random_processing_time(min_ms: int, max_ms: int, seed: int) -> Column:
    duration_ms = seeded_randint(
        "proposal_id", min_ms, max_ms, name="processing_time", seed=seed
    )
    return duration_ms.cast("int").alias("processing_time_ms")
