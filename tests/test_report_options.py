"""Tests for non-default report options, using small inputs that are easy to verify by hand."""

from datetime import datetime
from decimal import Decimal

from tallyglass.functions.times import MINUTE
from tallyglass.plans.credit import listings, portfolio
from tallyglass.plans.orders.reports import customer_running_value
from tallyglass.plans.telemetry import statements, tables
from tallyglass.plans.tracing import workload
from tests.building import ago, write_exports, make_df, values

SNAPSHOT = {"instance": "a", "snapshot_ts": ago()}


def test_own_text_extracts_statement_from_batch_text(spark):
    statement = SNAPSHOT | {
        "engine": "sqlserver",
        "query_text": "first; second",
        "statement_start_offset": 14,
        "statement_end_offset": -1,
    }
    stats_df = make_df(spark, "statement_stats", [statement])
    assert values(
        statements.slowest_by_total(stats_df, own_text=True), "query_text"
    ) == [("second",)]


def test_scan_health_can_be_limited_to_most_scanned_tables(spark):
    rows = [
        SNAPSHOT
        | {
            "engine": "postgres",
            "object_id": n,
            "seq_scan": scans,
            "seq_tup_read": tuples_read,
        }
        for n, (scans, tuples_read) in enumerate([(0, 900), (1, 5), (1, 70), (1, 1)])
    ]
    report_df = tables.get_scan_health(
        make_df(spark, "table_stats", rows), most_scanned=2
    )
    assert values(report_df, "rank", "object_id") == [(1, 2), (2, 1)]


def test_running_value_can_break_ties_by_newest_order(spark, tmp_path):
    source = write_exports(
        tmp_path,
        orders=[(day, day, "O", 1.0, datetime(2001, 1, day)) for day in (1, 2, 3)],
        lineitem=[(day, 1, 1, 1.0, 5.0) for day in (1, 2, 3)],
        part=[(1, 10)],
    )
    for prefer_newest, expected_order_id in [(False, 1), (True, 3)]:
        top_df = customer_running_value(
            spark, source, amount_above=None, k=1, newest_wins_ties=prefer_newest
        )
        assert values(top_df, "order_id") == [(expected_order_id,)]


def test_top_customer_pairs_fills_remaining_ranks_from_last_included_analysis(spark):
    customers = [
        {"customer_id": customer_id, "credit_score": 2} for customer_id in (7, 8)
    ]
    pairs_df = listings.list_top_customer_pairs(
        make_df(spark, "credit_customers", customers),
        make_df(spark, "credit_proposals", [(1, 0, Decimal(2))]),
        make_df(spark, "credit_analysis", [(1, 1), (2, 1), (3, 1)]),
        score_above=1,
        amount_above=1,
        k=3,
    )
    assert values(pairs_df, "rank", "analysis_id", "customer_id") == [
        (1, 1, 7),
        (2, 1, 8),
        (3, 2, 7),
    ]


def test_service_catalog_performance_accepts_custom_catalog(spark):
    proposals_df = make_df(
        spark, "credit_proposals", [{"service_id": 1, "status": "APPROVED"}]
    )
    catalog = [portfolio.Product(9, "Student Loan")]
    report_df = portfolio.service_catalog_performance(proposals_df, catalog=catalog)
    assert values(report_df) == [(9, "Student Loan", 0, 0, 0, None, None)]


def test_workload_profile_accepts_shorter_period(spark):
    samples = [(n, "a", ago(minutes=1), f"SELECT {n}", n * 100) for n in range(3)]
    profile_df = workload.workload_profile(
        make_df(spark, "query_samples", samples), period=2 * MINUTE
    )
    columns = ("hour_start", "statement", "calls_per_minute", "p95_ms")
    assert values(profile_df, *columns) == [(ago(minutes=2), "SELECT ?", 1.5, 190.0)]
