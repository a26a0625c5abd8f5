"""Tests for reports on the seeded tables, with expected values derived by hand from the seed formulas."""

from datetime import date
from decimal import Decimal

import pytest

from tallyglass.clock import EXPORT_TIME
from tallyglass.plans.credit import jobs, reports, seeds
from tallyglass.sources.store import Store
from tests.building import collect_by_key, values


@pytest.fixture(scope="module")
def seeded(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("seeded"))
    jobs.seed_customers(spark, root, root, count=10_000)
    jobs.seed_proposals(spark, root, root, count=50_000)
    jobs.seed_analyses(spark, root, root)
    return root


def test_first_customer_has_expected_fields(spark, seeded):
    (customer,) = values(
        Store(spark, seeded).read("credit_customers").filter("customer_id = 1")
    )
    identity_fields = (
        1,
        "00000000001",
        "Cliente 1",
        "cliente1@example.com",
        "11000000001",
    )
    assert customer[:8] == (*identity_fields, date(2003, 1, 31), 301, Decimal(1501))


@pytest.mark.parametrize(
    ("engine", "amount", "without_amount"),
    [("postgres", "901.80", 5), ("sqlserver", "1001.80", 0)],
)
def test_approved_amount_differs_by_engine(spark, engine, amount, without_amount):
    proposals_df = seeds.generate_proposals(
        spark, 50, 10, as_of=EXPORT_TIME, engine=engine
    )
    approved_amounts = collect_by_key(
        proposals_df.filter("status = 'APPROVED'"), "proposal_id", "approved_amount"
    )
    assert approved_amounts[2] == Decimal(amount)
    assert list(approved_amounts.values()).count(None) == without_amount


def test_totals_and_rates(spark, seeded):
    assert values(reports.status_board(spark, seeded)) == [
        (10_000, 50_000, 45_000, 5000, 5000, 30_000, 5000, 75.0, 12.5, 12.5)
    ]
    assert (
        values(reports.status_distribution(spark, seeded), "percent")
        == [(60,)] + [(10,)] * 4
    )
    products = values(
        reports.product_performance(spark, seeded), "approved_count", "approval_rate"
    )
    assert products == [(7500, 60)] * 4
    assert (
        sum(total for (total,) in values(reports.daily_report(spark, seeded), "total"))
        == 2881
    )


def test_risk_distribution_covers_all_proposals(spark, seeded):
    columns = ("status", "proposal_count", "avg_risk_score")
    groups = values(reports.risk_distribution(spark, seeded), *columns)
    assert (len(groups), sum(count for _, count, _ in groups)) == (12, 50_000)
    assert [status for status, _, score in groups if score is None] == ["PENDING"] * 2


def test_customer_and_listing_reports(spark, seeded):
    band_counts = values(reports.score_bands(spark, seeded), "total_customers")
    assert band_counts == [(1699,), (3400,), (1700,), (1601,), (1600,)]
    assert reports.customer_proposal_stats(spark, seeded).count() == 3184
    assert reports.large_approved(spark, seeded).count() == 24_600
    assert values(reports.cross_totals(spark, seeded)) == [
        (4_950_000, 25_999.5, 128_697_525_000)
    ]
    assert (
        values(reports.prime_pairs(spark, seeded), "requested_amount")
        == [(50_999,)] * 100
    )


def test_decision_counts_for_seeded_proposals(spark, seeded):
    decisions_df = jobs.proposal_decisions(spark, seeded)
    counts_df = decisions_df.groupBy(
        "status", (decisions_df["score"] >= 600).alias("in_full")
    ).count()
    assert sorted(values(counts_df)) == [
        ("APPROVED", False, 1700),
        ("APPROVED", True, 2450),
        ("REJECTED", False, 850),
    ]
