"""Tests for the metric table, the dashboard, and series operators with non-default options."""

import math
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import DataFrameWriter

from tallyglass.clock import EXPORT_TIME
from tallyglass.functions.times import MINUTE, SECOND
from tallyglass.operators.series import TimeRange
from tallyglass.plans.metrics import jobs, reports
from tallyglass.plans.metrics.panels import DASHBOARD
from tallyglass.plans.metrics.thresholds import AlertRule, ColourScale
from tallyglass.sources.store import Store
from tests.building import ago, write_exports, values
from tests.comparison import REFERENCE_SQL, assert_table_equal, run_sql

PANELS = [panel for section in DASHBOARD.values() for panel in section]


def group_samples_by_series(samples) -> dict:
    """Map each (metric, instance, labels) key to its (time, value) pairs in time order."""
    series = defaultdict(dict)
    for instance, metric, labels, ts, value in zip(*samples.to_pydict().values()):
        if value is not None and not math.isnan(value):
            points = series[metric, instance, tuple(sorted(labels))]
            points[ts] = max(value, points.get(ts, value))
    return {key: sorted(points.items()) for key, points in series.items()}


def level_at(points: list, step) -> float | None:
    recent_values = [value for ts, value in points if step - 5 * MINUTE < ts <= step]
    return recent_values[-1] if recent_values else None


def rate_at(points: list, step, window=MINUTE) -> float | None:
    window_points = [(ts, value) for ts, value in points if step - window <= ts < step]
    increases = [
        curr if curr < prev else curr - prev
        for (_, prev), (_, curr) in pairwise(window_points)
    ]
    return (
        sum(increases) / ((window_points[-1][0] - window_points[0][0]) / SECOND)
        if increases
        else None
    )


def compute_panel_values(line, series: dict, step, per_server: bool) -> dict:
    """Return the values of one panel line at the given step, keyed by (instance, labels)."""
    values_by_scope = defaultdict(dict)
    for (metric, instance, labels), points in series.items():
        if metric == line.metric and line.match.items() <= dict(labels).items():
            value = (rate_at if line.rate else level_at)(points, step)
            if value is not None:
                values_by_scope[instance if per_server else None][
                    instance, labels
                ] = value
    panel_values = {}
    for scope, series_values in values_by_scope.items():
        if line.combine:
            panel_values[scope, ()] = {"sum": sum, "min": min}[line.combine](
                series_values.values()
            )
        else:
            panel_values |= sorted(
                series_values.items(), key=lambda item: (-item[1], item[0])
            )[: line.top]
    return panel_values


@pytest.mark.parametrize("per_server", [False, True])
def test_dashboard_matches_per_panel_reference(
    spark, awkward, awkward_rows, target, per_server
):
    series = group_samples_by_series(awkward_rows["metric_samples"])
    expected_points = {}
    points_by_series = defaultdict(list)
    for panel_id, panel in enumerate(PANELS, 1):
        thresholds = (
            [(-math.inf, panel.scale.base), *panel.scale.steps] if panel.scale else []
        )
        for line_id, line in enumerate(panel.lines, 1):
            for step in (ago(seconds=seconds) for seconds in range(3600, -1, -30)):
                for (instance, labels), value in compute_panel_values(
                    line, series, step, per_server
                ).items():
                    colour = [
                        None,
                        *(name for threshold, name in thresholds if value >= threshold),
                    ][-1]
                    legend = line.legend.format_map(defaultdict(str, labels))
                    key = (panel_id, line_id, instance, labels)
                    expected_points[*key, step] = (legend, pytest.approx(value), colour)
                    points_by_series[key].append((value, colour))

    legends_df = jobs.dashboard_refresh(spark, awkward, target, per_server=per_server)

    stored = values(Store(spark, target).read("panel_points"))
    assert len(stored) == len(expected_points)
    for panel_id, line_id, instance, labels, legend, step, value, colour in stored:
        assert (legend, value, colour) == expected_points[
            panel_id, line_id, instance, tuple(labels), step
        ]

    columns = ("panel_id", "line_id", "points", "last_value", "max_value", "colour")
    expected_summaries = [
        (
            *key[:2],
            len(points),
            points[-1][0],
            max(value for value, _ in points),
            points[-1][1],
        )
        for key, points in points_by_series.items()
    ]
    actual_summaries = sorted(values(legends_df.filter("points > 0"), *columns))
    assert actual_summaries == [
        pytest.approx(summary) for summary in sorted(expected_summaries)
    ]
    line_keys = set(values(legends_df, "panel_id", "line_id"))
    assert len(line_keys) == sum(len(panel.lines) for panel in PANELS) == 55


def test_repeated_collection_is_idempotent(spark, awkward, target, stopped):
    jobs.collect_wait_metrics(spark, awkward, target)
    jobs.collect_query_metrics(spark, awkward, target)
    with stopped(version=3):
        jobs.collector_export(spark, awkward, target)
    for _ in range(2):
        summary = jobs.collector_export(spark, awkward, target)
        assert_table_equal(
            summary.toArrow(), run_sql(REFERENCE_SQL["collector_export"], awkward)
        )


@pytest.mark.parametrize("family", ["query", "session", "wait", "buffer", "index"])
def test_collected_values_are_stored_exactly_once(spark, awkward, target, family):
    for _ in range(2):
        metrics_df = getattr(jobs, f"collect_{family}_metrics")(spark, awkward, target)
        expected = [
            float(value)
            for (value,) in values(metrics_df, "value")
            if value is not None
        ]
        stored = values(Store(spark, target).read("metric_samples"), "value")
        assert sorted(value for (value,) in stored) == sorted(expected)


def test_dashboard_includes_detail_metrics(spark, data_dir):
    legends_df = jobs.dashboard_refresh(spark, str(data_dir / "sf0.001"))
    details_df = spark.read.parquet(
        str(data_dir / "sf0.001" / "metric_details.parquet")
    )
    assert set(values(details_df, "metric")) <= set(
        values(legends_df.filter("points > 0"), "metric")
    )


def test_dashboard_reads_collected_metrics(spark, awkward, target):
    jobs.collect_buffer_metrics(spark, awkward, target, labels={"team": "dba"})
    legends_df = jobs.dashboard_refresh(spark, target).filter("points > 0")
    assert ("a", "ResourceDB", "db_name=ResourceDB,host_name=a,team=dba") in values(
        legends_df, "instance", "legend", "labels"
    )


def test_later_duplicate_with_higher_value_replaces_stored_point(
    spark, tmp_path, target
):
    write_exports(
        tmp_path, statement_stats=[], session_stats=[], server_stats=[], table_stats=[]
    )
    for value in (2.0, 1.0, 3.0):
        source = write_exports(
            tmp_path, metric_samples=[("a", "m", [("env", "old")], ago(), value)]
        )
        jobs.collector_export(spark, source, target)
    ((labels, value),) = values(
        Store(spark, target).read("metric_samples"), "labels", "value"
    )
    assert (dict(labels), value) == ({"env": "lab", "host_name": "a"}, 3.0)


@pytest.fixture
def export_plan(spark, tmp_path, target, monkeypatch, capsys):
    """Return a helper that exports only scraped samples and captures the write's physical plan.

    The plan text is truncated at the scan of those samples.
    """
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    def capture_plan(samples: list[tuple]) -> str:
        write_exports(
            tmp_path,
            statement_stats=[],
            session_stats=[],
            server_stats=[],
            table_stats=[],
        )
        jobs.collector_export(
            spark, write_exports(tmp_path, metric_samples=samples), target
        )
        return capsys.readouterr().out.rpartition("labels:map")[0]

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return capture_plan


def test_scraped_samples_are_shuffled_once_and_sorted_once(export_plan):
    plan = export_plan([("a", "m", [], ago(seconds=n), 1.0) for n in range(500)])
    assert [
        plan.count(operator) for operator in ("Exchange", "Sort [", "Aggregate")
    ] == [1, 1, 0]


def test_hot_key_is_preaggregated_before_range_partitioning(spark, target, export_plan):
    unique_samples = [("a", "m", [], ago(seconds=n + 1), 1.0) for n in range(400)]
    plan = export_plan(
        unique_samples + [("a", "m", [], ago(), float(n)) for n in range(200)]
    )
    assert "partial_max" in plan.partition("rangepartitioning")[2]
    stored = values(Store(spark, target).read("metric_samples"), "value")
    assert sorted(stored) == [(1.0,)] * 400 + [(199.0,)]


def test_edge_case_samples_are_deduplicated(spark, target, export_plan):
    sample_keys = [
        (None, "m", [], ago()),
        ("a", None, [], ago()),
        ("a", "m", None, ago()),
        ("a", "m", [], None),
        ("a", "m", [], ago()),
        ("a", "m", [("disk", None)], ago()),
        ("a", "no folder", [], ago()),
        ("a", "nor/this", [], ago()),
    ]
    samples = [
        (*key, value)
        for key in sample_keys
        for value in (1.0, 2.0, 2.0, None, math.nan)
    ]
    samples += [("a", "x.y", [("p", "1"), ("q", "2")], ago(), 1.0)]
    samples += [("a", "x_y", [("q", "2"), ("env", "old"), ("p", "1")], ago(), 2.0)]
    export_plan(samples)
    stored = Store(spark, target).read("metric_samples")
    assert stored.columns == ["instance", "metric", "labels", "ts", "value", "rival"]
    assert values(stored, "value", "rival") == [(2.0, 0)] * (len(sample_keys) + 1)


@pytest.mark.parametrize(("window", "step"), [(300, 10), (45, 30), (20, 60)])
def test_counter_rate_with_custom_window_and_step(
    spark, awkward, awkward_rows, window, step
):
    expected = defaultdict(list)
    for (metric, instance, _), points in group_samples_by_series(
        awkward_rows["metric_samples"]
    ).items():
        for step_ts in (ago(seconds=seconds) for seconds in range(-600, 4500, step)):
            rate = (
                rate_at(points, step_ts, window * SECOND)
                if metric.endswith("_total")
                else None
            )
            if rate is not None:
                expected[instance, step_ts].append(rate)

    rates = reports.counter_rate(
        spark, awkward, window=window * SECOND, step=step * SECOND
    )
    assert sorted(values(rates, "instance", "step_ts", "rate")) == [
        (*key, pytest.approx(rate))
        for key in sorted(expected)
        for rate in sorted(expected[key])
    ]


def test_selectors_alert_rules_and_colour_scales_are_configurable(spark, tmp_path):
    source = write_exports(
        tmp_path,
        metric_samples=[
            ("a", "load", [("disk", "1")], ago(minutes=5), 7.0),
            ("a", "load", [("disk", "2")], ago(minutes=1), 3.0),
            ("a", "other", [("disk", "1")], ago(minutes=1), 9.0),
        ],
    )
    period = TimeRange(EXPORT_TIME, span=2 * MINUTE, step=MINUTE)
    aligned_df = reports.aligned_series(
        spark, source, period=period, metric="load", match={"disk": "1"}
    )
    assert values(aligned_df, "step_ts", "value") == [
        (ago(minutes=2), 7.0),
        (ago(minutes=1), 7.0),
    ]

    gauges = {"load": ColourScale("blue", ((3, "amber"), (5, "black")))}
    stat_panels_df = reports.dashboard_stat_panels(
        spark, source, period=period, gauges=gauges
    )
    assert values(stat_panels_df, "value", "colour") == [(3.0, "amber")]

    rules = [
        AlertRule("busy", "load", 3),
        AlertRule("idle", "load", 7, low_is_bad=True),
    ]
    alerts = values(reports.metric_alerts(spark, source, rules=rules), "rule", "value")
    assert sorted(alerts) == [("busy", 7.0), ("idle", 3.0)]
