"""Entry points for read-only reports on the metric samples in `source`.

`period` sets a report's time range and step, and defaults to the last hour in 30-second steps. Extra
keyword options are forwarded to the function that builds the report and are documented there.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyglass.clock import EXPORT_TIME
from tallyglass.operators.series import (
    TimeRange,
    align_to_steps,
    compute_rates,
    select_series,
    format_label_column,
)
from tallyglass.plans.metrics import alerts, monitoring
from tallyglass.plans.metrics.thresholds import (
    ALERT_RULES,
    GAUGE_SCALES,
    AlertRule,
    ColourScale,
)
from tallyglass.sources.tables import read_tables

SAMPLES = "metric_samples"
LAST_HOUR = TimeRange(EXPORT_TIME)


def aligned_series(
    spark: SparkSession,
    source: str,
    *,
    period: TimeRange = LAST_HOUR,
    metric: str | None = None,
    match: Mapping[str, str] | None = None,
) -> DataFrame:
    """Align series to a common time grid, optionally filtering by metric and labels."""
    (samples,) = read_tables(spark, source, SAMPLES)
    points = select_series(samples, None if metric is None else [metric], match)
    return format_label_column(align_to_steps(points, period))


def aggregate_series(
    spark: SparkSession, source: str, *, period: TimeRange = LAST_HOUR, **options
) -> DataFrame:
    """Return fleet-wide sessions, online databases and minimum page life expectancy per step."""
    return monitoring.aggregate_across_series(
        *read_tables(spark, source, SAMPLES), period, **options
    )


def counter_rate(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return each counter's per-second rate over a one-minute sliding window, handling resets."""
    points = monitoring.select_counter_points(*read_tables(spark, source, SAMPLES))
    return format_label_column(compute_rates(points, **options))


def topk_series(
    spark: SparkSession, source: str, *, period: TimeRange = LAST_HOUR, **options
) -> DataFrame:
    """Return the 10 slowest query series across the fleet at each step."""
    return monitoring.get_top_series(
        *read_tables(spark, source, SAMPLES), period, **options
    )


def topk_rates(
    spark: SparkSession, source: str, *, period: TimeRange = LAST_HOUR, **options
) -> DataFrame:
    """Return the top 10 wait counters by rate across the fleet at each step."""
    return monitoring.get_top_rates(
        *read_tables(spark, source, SAMPLES), period, **options
    )


def series_legend(
    spark: SparkSession, source: str, *, period: TimeRange = LAST_HOUR, **options
) -> DataFrame:
    """Return one legend row per series, with its display name, last value and maximum."""
    return monitoring.build_legend_lines(
        *read_tables(spark, source, SAMPLES), period, **options
    )


def dashboard_stat_panels(
    spark: SparkSession,
    source: str,
    *,
    period: TimeRange = LAST_HOUR,
    gauges: Mapping[str, ColourScale] = GAUGE_SCALES,
) -> DataFrame:
    """Return each server's overview gauges, coloured green, yellow or red by latest value."""
    return monitoring.get_gauge_colours(
        *read_tables(spark, source, SAMPLES), period, gauges=gauges
    )


def metric_alerts(
    spark: SparkSession, source: str, *, rules: Sequence[AlertRule] = ALERT_RULES
) -> DataFrame:
    """Return samples that breach a cache hit, page life, lock wait or query time threshold."""
    return alerts.find_breaches(*read_tables(spark, source, SAMPLES), rules=rules)


def alert_episodes(
    spark: SparkSession, source: str, *, rules: Sequence[AlertRule] = ALERT_RULES
) -> DataFrame:
    """Group consecutive breaches into incidents with a start time, end time and worst value."""
    return alerts.group_breaches_into_incidents(
        *read_tables(spark, source, SAMPLES), rules=rules
    )
