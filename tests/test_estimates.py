"""Tests for approximate results: distinct counts, latency percentiles and the approval model."""

from bisect import bisect_left, bisect_right
from decimal import Decimal
from statistics import mean

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, timestamp_seconds

from tallyglass.plans.credit import jobs, portfolio
from tallyglass.plans.credit.duckdb_sql import EXACT_APPLICANTS
from tallyglass.plans.credit.reports import distinct_applicants_estimate
from tallyglass.plans.tracing import workload
from tallyglass.plans.tracing.duckdb_sql import LATENCY_PERCENTILE_BOUNDS
from tallyglass.plans.tracing.reports import latency_percentile_estimate
from tallyglass.sources.store import Store
from tests.building import ago, collect_by_key, write_exports, values
from tests.comparison import run_sql


@pytest.fixture(params=["exports", "awkward"])
def source(request, data_dir, awkward) -> str:
    return awkward if request.param == "awkward" else str(data_dir / "sf0.1")


def index_rows_by_key(table) -> dict:
    return {row[:2]: row[2:] for row in zip(*table.to_pydict().values())}


def area_under_roc(labeled_scores: list[tuple[int, float]]) -> float:
    negative_scores = sorted(score for label, score in labeled_scores if label == 0)
    doubled_ranks = (
        bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
        for label, score in labeled_scores
        if label
    )
    return mean(doubled_ranks) / 2 / len(negative_scores)


def test_applicant_estimate_is_within_tolerance(spark, source):
    estimated = index_rows_by_key(distinct_applicants_estimate(spark, source).toArrow())
    exact = index_rows_by_key(run_sql(EXACT_APPLICANTS, source))
    assert estimated.keys() == exact.keys()
    for key, (proposal_count, applicant_count) in exact.items():
        assert estimated[key][0] == proposal_count >= estimated[key][1] >= 1
        assert estimated[key][1] == pytest.approx(applicant_count, rel=0.05, abs=2)


def test_applicant_estimate_is_accurate_at_high_cardinality(spark):
    proposals = spark.range(3_000_000).select(
        lit("PERSONAL").alias("proposal_type"),
        (col("id") % 2_000_000).alias("customer_id"),
        timestamp_seconds(col("id") % 3 * 86_400).alias("created_at"),
    )
    estimates = values(
        portfolio.estimate_distinct_applicants(proposals).orderBy("day"), "applicants"
    )
    assert estimates[0][0] == pytest.approx(1_000_000, rel=0.05)
    assert estimates[2][0] == pytest.approx(2_000_000, rel=0.05)


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, source):
    estimated = index_rows_by_key(latency_percentile_estimate(spark, source).toArrow())
    exact = index_rows_by_key(run_sql(LATENCY_PERCENTILE_BOUNDS, source))
    assert estimated.keys() == exact.keys()
    for key, (*exact_stats, lower_bound, upper_bound) in exact.items():
        assert estimated[key][:3] == pytest.approx(exact_stats)
        assert lower_bound <= estimated[key][3] <= upper_bound


def test_latency_percentile_is_accurate_across_many_partitions(spark):
    samples = spark.range(1, 1_000_001, numPartitions=50).withColumns(
        {"sample_id": col("id"), "instance": lit("a"), "duration_ms": col("id")}
    )
    estimates = values(workload.compute_latency_percentiles(samples), "p95_ms")
    assert all(945_000 <= estimate <= 955_000 for (estimate,) in estimates)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_model_matches_credit_score_baseline_on_holdout_set(
    spark, data_dir, target, scale
):
    source = str(data_dir / scale)
    predictions = jobs.approval_model(spark, source, target)
    predictions_by_id = collect_by_key(
        predictions, "proposal_id", "label", "probability"
    )
    expected = run_sql(
        """SELECT proposal_id, coalesce(credit_score, 500) AS score,
                  CASE WHEN status IN ('APPROVED', 'DISBURSED') THEN 1
                       WHEN status = 'REJECTED' THEN 0 END AS label
           FROM credit_proposals p LEFT JOIN credit_customers USING (customer_id)
           WHERE status = 'PENDING' OR label IS NOT NULL AND p.created_at >= '2024-01-17'""",
        source,
    ).to_pylist()
    assert {key: label for key, (label, _) in predictions_by_id.items()} == {
        row["proposal_id"]: row["label"] for row in expected
    }

    holdout = [
        prediction
        for prediction in predictions_by_id.values()
        if prediction[0] is not None
    ]
    baseline = [
        (row["label"], row["score"]) for row in expected if row["label"] is not None
    ]
    auc_by_predictor = {
        "probability": area_under_roc(holdout),
        "score": area_under_roc(baseline),
    }
    labels, probabilities = zip(*holdout)
    assert auc_by_predictor["probability"] >= auc_by_predictor["score"] - 0.02
    assert mean(probabilities) == pytest.approx(mean(labels), abs=0.05)

    quality_df = Store(spark, target).read("approval_model_quality")
    assert collect_by_key(quality_df, "predictor", "area_under_roc") == pytest.approx(
        auc_by_predictor
    )
    assert PipelineModel.load(quality_df.first()["model"]).stages


def test_model_scores_extreme_and_missing_inputs(spark, awkward):
    probabilities = values(jobs.approval_model(spark, awkward), "probability")
    assert probabilities and all(
        0 <= probability <= 1 for (probability,) in probabilities
    )


def test_model_training_excludes_holdout_set(spark, tmp_path):
    def make_proposal(proposal_id: int, status: str, days_ago: int) -> dict:
        base_fields = {"customer_id": 1, "requested_amount": Decimal(100)}
        return base_fields | {
            "proposal_id": proposal_id,
            "status": status,
            "created_at": ago(days=days_ago),
        }

    training_rows = [
        make_proposal(proposal_id, "REJECTED", 15) for proposal_id in range(50)
    ]
    holdout_rows = [
        make_proposal(proposal_id, "APPROVED", 14) for proposal_id in range(50, 500)
    ]
    source = write_exports(
        tmp_path, credit_customers=[], credit_proposals=training_rows + holdout_rows
    )
    ((probability,),) = set(values(jobs.approval_model(spark, source), "probability"))
    assert probability < 0.1
