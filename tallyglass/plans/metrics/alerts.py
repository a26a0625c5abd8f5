"""Evaluate alert rules against time series. A value equal to the threshold is not a breach."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, when

from tallyglass.functions.constants import create_literal_df
from tallyglass.operators.series import (
    SERIES_KEY,
    deduplicate_points,
    select_series,
    format_label_column,
)
from tallyglass.operators.sorting import asc
from tallyglass.operators.windows import with_window_measures, lag, running_sum
from tallyglass.plans.metrics.thresholds import ALERT_RULES, AlertRule


def find_breaches(
    samples: DataFrame, *, rules: Sequence[AlertRule] = ALERT_RULES
) -> DataFrame:
    """Return every data point that breaches an alert rule."""
    breaches = _evaluate_rules(
        deduplicate_points(_select_monitored_points(samples, rules)), rules
    ).filter("broken")
    return format_label_column(breaches).select(
        *SERIES_KEY, "ts", "rule", "threshold", "value"
    )


def group_breaches_into_incidents(
    samples: DataFrame, *, rules: Sequence[AlertRule] = ALERT_RULES
) -> DataFrame:
    """Group consecutive breaches of a series into incidents, each with its worst value.

    `resolved_at` is the timestamp of the next healthy point, or null if the incident is ongoing.
    """
    points = _select_monitored_points(samples, rules)
    is_breach = col("broken")
    healthy_flag = (~col("broken")).cast("int")
    windowed_df = with_window_measures(
        _evaluate_rules(deduplicate_points(points), rules),
        {"healthy_so_far": running_sum(healthy_flag), "follows_breach": lag(is_breach)},
        [asc("ts")],
        per=[*SERIES_KEY, "rule"],
        spread_like=_evaluate_rules(points, rules),
    )
    # Keep only breaches and the points that resolve them. Most points are healthy, and each would
    # otherwise form its own group.
    incident_points = windowed_df.filter(is_breach | col("follows_breach"))
    # Gaps and islands: consecutive breaches and the point that resolves them have the same number
    # of preceding healthy points.
    island_id = (col("healthy_so_far") - healthy_flag).alias("run")
    worst_value = when(col("low_is_bad"), F.min("value")).otherwise(F.max("value"))
    incidents = incident_points.groupBy(
        *SERIES_KEY, "rule", "low_is_bad", island_id
    ).agg(
        F.min("ts").alias("started_at"),
        F.max(when(~is_breach, col("ts"))).alias("resolved_at"),
        count_if(is_breach).alias("breaches"),
        worst_value.alias("worst_value"),
    )
    return format_label_column(
        incidents.filter(col("breaches") > 0).drop("low_is_bad", "run")
    )


def _select_monitored_points(
    samples: DataFrame, rules: Sequence[AlertRule]
) -> DataFrame:
    return select_series(samples, {rule.metric for rule in rules})


def _evaluate_rules(points: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    schema = "rule string, metric string, threshold double, low_is_bad boolean"
    rules_df = broadcast(create_literal_df(points.sparkSession, rules, schema))
    value = col("value")
    threshold = col("threshold")
    is_breach = when(col("low_is_bad"), value < threshold).otherwise(value > threshold)
    return points.join(rules_df, "metric").withColumn("broken", is_breach)
