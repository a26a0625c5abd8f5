"""Tests for the command-line interface and ad hoc SQL queries."""

from datetime import datetime

import pytest

from tallyglass import cli
from tallyglass.catalog import JOBS
from tallyglass.functions.times import MINUTE
from tallyglass.operators.series import TimeRange
from tallyglass.plans.metrics.thresholds import AlertRule, ColourScale
from tallyglass.sources.store import Store
from tallyglass.sources.tables import run_sql
from tests import comparison
from tests.building import ago

# Representative ad hoc queries that users run against these tables.
AD_HOC_QUERIES = {
    "filters": """SELECT proposal_id, CASE WHEN risk_score >= 600 THEN 'safe' END AS kind
        FROM credit_proposals WHERE status NOT IN ('PENDING', 'REJECTED')
        AND proposal_type ILIKE '%vehicle%' AND approved_amount IS NOT NULL""",
    "correlated subqueries": """SELECT customer_id,
        (SELECT count(*) FROM credit_proposals p WHERE p.customer_id = c.customer_id) AS filed,
        (SELECT max(risk_score) FROM credit_proposals p WHERE p.customer_id = c.customer_id) AS best
        FROM credit_customers c""",
    "lateral join": """SELECT customer_id, latest FROM credit_customers c, LATERAL (
        SELECT max(proposal_id) AS latest FROM credit_proposals p
        WHERE p.customer_id = c.customer_id) own""",
    "union": """SELECT 'customers' AS kind, count(*) AS total FROM credit_customers
        UNION ALL SELECT 'products', count(DISTINCT product_id) FROM inventory""",
}


@pytest.fixture(autouse=True)
def own_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_lists_every_job_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys()


def test_parses_settings_into_typed_options():
    raw_settings = [
        "period.end=2024-01-30T12:00",
        "period.step=2m",
        "metric=up",
        'match={"a": "1"}',
    ]
    options = cli.parse_job_options(
        JOBS["aligned_series"], list(map(cli.parse_setting, raw_settings))
    )
    assert options["period"] == TimeRange(datetime(2024, 1, 30, 12), step=2 * MINUTE)
    assert (options["metric"], options["match"]) == ("up", {"a": "1"})


def test_parses_alert_rules_and_colour_scales_from_json():
    rules = cli.parse_setting(
        'rules=[{"rule": "busy", "metric": "load", "threshold": 3}]'
    )
    assert cli.parse_job_options(JOBS["metric_alerts"], [rules]) == {
        "rules": (AlertRule("busy", "load", 3),)
    }
    gauges = cli.parse_setting(
        'gauges={"load": {"base": "green", "steps": [[3, "red"]]}}'
    )
    assert cli.parse_job_options(JOBS["dashboard_stat_panels"], [gauges]) == {
        "gauges": {"load": ColourScale("green", ((3, "red"),))}
    }


@pytest.mark.parametrize(
    "mistake", [["--set", "weeks=2"], ["--set", "days"], ["--target", "x"]]
)
def test_invalid_option_exits_with_usage_error(awkward, mistake):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["run", "risk_distribution", awkward, *mistake])


def test_load_compact_and_report_from_store(spark, awkward, target, tmp_path):
    output_path = str(tmp_path / "report")
    cli.main(["run", "credit_database_load", awkward, "--target", target])
    cli.main(["compact", target, "credit_proposals"])
    cli.main(
        ["run", "recent_proposals", target, "--set", "k=2", "--output", output_path]
    )
    assert (Store(spark, target).version, spark.read.parquet(output_path).count()) == (
        2,
        2,
    )


@pytest.mark.parametrize("kind", AD_HOC_QUERIES)
def test_ad_hoc_sql_matches_reference(spark, awkward, kind):
    result = run_sql(spark, awkward, AD_HOC_QUERIES[kind]).toArrow()
    comparison.assert_table_equal(
        result, comparison.run_sql(AD_HOC_QUERIES[kind], awkward)
    )


def test_binds_sql_parameters(awkward, capsys):
    statement = (
        "SELECT count(*) > 0 AS found FROM inventory WHERE last_updated > :since"
    )
    cli.main(["sql", awkward, statement, "--set", f"since={ago(days=2).isoformat()}"])
    assert "true" in capsys.readouterr().out
