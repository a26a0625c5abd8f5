"""Test the query execution, trace, alert and credit reports against hand-calculated values."""

from decimal import Decimal

import pytest

from tallyglass.catalog import JOBS
from tallyglass.plans.metrics.thresholds import AlertRule
from tests.building import ago, collect_by_key, write_exports, values
from tests.test_credit_services import customer, proposal


def execution(
    sample_id: int, server: str, span_id: str, sql_text: str, *metrics
) -> tuple:
    """Build a query sample row; `metrics` is duration, wait type, wait time, CPU time and logical reads."""
    trace_comment = f"/*ddps='web',ddtid='t',ddsid='{span_id}'*/ " if span_id else ""
    return (
        sample_id,
        server,
        ago(seconds=10 * sample_id),
        trace_comment + sql_text,
        *metrics,
    )


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    executions = [
        execution(1, "a", "deep", "SELECT 1", 30, "LOCK", 6, 5, 100),
        execution(2, "a", "root", "SELECT 2", 30, "IO", 3, 1, None),
        execution(3, "a", "orphan", "SELECT 'x'", 12, "NET", 3, None, 1),
        execution(4, "a", "loop", "COMMIT", None, None, 9),
        execution(5, "b", "", "SELECT 3", 8, "IO", 0),
    ]
    spans = [
        ("root", "t", None, "api", "GET /a", ago(), 100),
        ("middle", "t", "root", "risk", None, ago(), 50),
        ("deep", "t", "middle", "db", None, ago(), 40),
        ("orphan", "t", "lost", "db", None, ago(), 20),
        ("loop", "t", "loop", "db", None, ago(), 20),
        ("root", "u", None, "api", "GET /a", ago(), 140),
        ("root", "v", None, "api", None, ago(), 0),
    ]
    base_session = {"instance": "a", "snapshot_ts": ago()}
    load_values = [9.0, 7.0, 1.0, 6.0]
    source = write_exports(
        tmp_path_factory.mktemp("worked"),
        query_samples=executions * 2,
        trace_spans=spans * 2,
        session_stats=[
            base_session | {"session_id": n, "waiting_tasks": [("x", 1, None)]}
            for n in (1, 2)
        ],
        metric_samples=[
            ("a", "load", [], ago(seconds=40 - 10 * n), v)
            for n, v in enumerate(load_values)
        ],
        credit_customers=[customer(1), customer(2)],
        credit_proposals=[
            proposal(1, status="APPROVED", approved_amount=Decimal(40)),
            proposal(2, status="DISBURSED", approved_amount=Decimal(5)),
            proposal(3),
        ],
        credit_analysis=[(1, 1)],
    )
    return lambda job_name, **options: JOBS[job_name](spark, source, **options)


@pytest.mark.parametrize("in_row", [100, 2])
def test_executions_are_attributed_to_root_request_or_left_unattributed(report, in_row):
    assert set(values(report("endpoint_database_time", in_row=in_row))) == {
        ("api", "GET /a", 2, 240, 2, 60, 9, 25.0),
        ("api", None, 1, 0, 0, None, None, None),
        (None, None, 0, None, 3, 20, 12, None),
    }


def test_statements_are_profiled_per_server(report):
    assert set(values(report("server_statement_profile"))) == {
        (
            "a",
            "SELECT ?",
            1,
            3,
            72,
            24,
            6,
            101,
            None,
            None,
            None,
            1,
            "LOCK",
            50,
            "IO",
            25,
        ),
        ("a", "COMMIT", 2, 1, *[None] * 12),
        ("b", "SELECT ?", 1, 1, 8, 8, *[None] * 5, 5, *[None] * 4),
    }


def test_fleet_overview(report):
    assert set(values(report("fleet_overview"))) == {
        ("a", 4, 4 / 30, 24, 2, 2, 50, "LOCK", 50),
        ("b", 1, None, 8, None, None, None, None, None),
    }


def test_throughput_by_calling_service(report):
    actual = collect_by_key(
        report("service_throughput"),
        "service",
        "period_start",
        "calls",
        "total_ms",
        "wait_ms",
    )
    assert actual == {"web": (ago(hours=1), 4, 72, 12), None: (ago(hours=1), 1, 8, 0)}


def test_wait_timeline(report):
    assert collect_by_key(
        report("wait_timeline"), "wait_type", "instance", "share_pct"
    ) == {
        "LOCK": ("a", 50),
        "IO": ("a", 25),
        "NET": ("a", 25),
    }


def test_consecutive_breaches_are_grouped_into_one_episode(report):
    episodes_df = report("alert_episodes", rules=[AlertRule("busy", "load", 5)])
    assert collect_by_key(
        episodes_df, "started_at", "resolved_at", "breaches", "worst_value"
    ) == {
        ago(seconds=40): (ago(seconds=20), 2, 9),
        ago(seconds=10): (None, 1, 6),
    }


def test_portfolio_and_customer_credit_summaries(report):
    summary = dict(values(report("portfolio_summary")))
    assert summary == {
        "customers": 2,
        "proposals": 3,
        "pending": 1,
        "approved": 1,
        "analyses": 1,
    }
    total_columns = ("total_proposals", "approved_count", "total_credit")
    assert collect_by_key(report("customer_credit_summary"), "cpf", *total_columns) == {
        "1": (3, 1, 40),
        "2": (0, 0, 0),
    }
