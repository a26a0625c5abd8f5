"""Test that alert aggregation memory scales with the number of incidents, not healthy samples."""

from tallyglass.plans.metrics import alerts
from tallyglass.plans.metrics.thresholds import AlertRule
from tests.building import ago, collect_by_key, make_df


def count_last_aggregation_groups(df) -> int:
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    while not node.nodeName().endswith("Aggregate"):
        node = node.children().head()
    return node.metrics().apply("numOutputRows").value()


def test_aggregates_one_group_per_incident_and_keeps_resolved_at(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    rows = [
        ("a", "load", {}, ago(seconds=age), 9 if age % 3 == 0 else 1)
        for age in range(900)
    ]
    samples_df = make_df(spark, "metric_samples", rows)
    incidents_df = alerts.group_breaches_into_incidents(
        samples_df, rules=[AlertRule("busy", "load", 5)]
    )
    assert collect_by_key(incidents_df, "started_at", "resolved_at", "breaches") == {
        ago(seconds=age): (ago(seconds=age - 1) if age else None, 1)
        for age in range(0, 900, 3)
    }
    assert count_last_aggregation_groups(incidents_df) == 300
