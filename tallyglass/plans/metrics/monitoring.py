"""Standalone queries over fleet metrics: aggregations, top-k rankings, legends and colours."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    forall,
    lit,
    map_entries,
    try_element_at,
    when,
)

from tallyglass.functions.constants import typed_literal, create_literal_df
from tallyglass.functions.labels import render_legend
from tallyglass.operators.series import (
    RATE_WINDOW,
    SERIES_KEY,
    TimeRange,
    align_to_steps,
    latest_point,
    compute_rates,
    select_series,
    format_label_column,
)
from tallyglass.operators.sorting import asc, desc, top_k
from tallyglass.plans.metrics.thresholds import GAUGE_SCALES, ColourScale

QUERY_TIME_METRIC = "sqlserver_query_avg_elapsed_time_us"
WAIT_TIME_METRIC = "sqlserver_os_wait_duration_seconds_total"


@dataclass(frozen=True)
class SeriesAggregation:
    """A 'sum', 'min' or 'max' aggregation over a metric's series that match the given labels."""

    metric: str
    combine: str
    match: Mapping[str, str] = field(default_factory=dict)


# Fleet-wide aggregations shown at the top of the dashboard.
FLEET_AGGREGATIONS = (
    SeriesAggregation("sqlserver_sessions_count", "sum"),
    SeriesAggregation("sqlserver_database_count", "sum", {"database_status": "online"}),
    SeriesAggregation("sqlserver_page_life_expectancy_seconds", "min"),
)

# Legend templates, keyed by metric name.
LEGEND_TEMPLATES = {
    QUERY_TIME_METRIC: "[{db_name}] {query_text}",
    WAIT_TIME_METRIC: "{wait_category} / {wait_type}",
    "sqlserver_sessions_count": "{status}",
}


def aggregate_across_series(
    samples: DataFrame,
    grid: TimeRange,
    *,
    combinations: Sequence[SeriesAggregation] = FLEET_AGGREGATIONS
) -> DataFrame:
    """Return each aggregation's value and series count across all servers at each step."""
    aggregation_specs = create_literal_df(
        samples.sparkSession,
        combinations,
        "metric string, combine string, match map<string,string>",
    )
    aligned = align_to_steps(
        select_series(samples, {spec.metric for spec in combinations}), grid
    )
    return (
        aligned.join(broadcast(aggregation_specs), "metric")
        .filter(has_matching_labels())
        .groupBy("metric", "step_ts", "combine")
        .agg(aggregated_value().alias("value"), count("*").alias("series_count"))
        .drop("combine")
    )


def has_matching_labels() -> Column:
    """Return a predicate that is true when `labels` contains every entry of the `match` map."""
    return forall(map_entries("match"), lambda entry: array_contains("labels", entry))


def aggregated_value() -> Column:
    """Return the sum, min or max aggregate of `value`, chosen by the `combine` grouping column."""
    agg_funcs = {"sum": F.sum, "min": F.min, "max": F.max}
    return coalesce(
        *(
            when(col("combine") == name, func("value"))
            for name, func in agg_funcs.items()
        )
    )


def get_top_series(
    samples: DataFrame, grid: TimeRange, *, metric: str = QUERY_TIME_METRIC, k: int = 10
) -> DataFrame:
    """Return a metric's top `k` series by value across all servers, ranked per step."""
    aligned = format_label_column(
        align_to_steps(select_series(samples, [metric]), grid)
    )
    return _top_k_per_step(aligned, "value", k).select(
        "step_ts", "rank", "instance", "labels", "value"
    )


def get_top_rates(
    samples: DataFrame, grid: TimeRange, *, metric: str = WAIT_TIME_METRIC, k: int = 10
) -> DataFrame:
    """Return a counter's top `k` series by rate across all servers, ranked per step.

    Rates are compared to six decimal places so that floating-point noise does not break ties.
    """
    rates = format_label_column(
        compute_rates_on_grid(select_series(samples, [metric]), grid)
    )
    ranked = _top_k_per_step(rates.withColumn("level", F.round("rate", 6)), "level", k)
    return ranked.select("step_ts", "rank", "instance", "labels", "rate")


def compute_rates_on_grid(points: DataFrame, grid: TimeRange) -> DataFrame:
    """Compute rates at each step of `grid`, using only points in its range or lookback window."""
    points_in_range = points.filter(grid.covers("ts", lead=RATE_WINDOW))
    return compute_rates(points_in_range, RATE_WINDOW, grid.step).filter(
        grid.covers("step_ts")
    )


def select_counter_points(samples: DataFrame) -> DataFrame:
    """Return the points of all cumulative counters, identified by the `_total` suffix."""
    return select_series(samples.filter(col("metric").endswith("_total")))


def build_legend_lines(
    samples: DataFrame,
    period: TimeRange,
    *,
    legends: Mapping[str, str] = LEGEND_TEMPLATES
) -> DataFrame:
    """Return each series' legend, last value and maximum. Legends default to the metric name."""
    template = try_element_at(
        typed_literal(dict(legends), "map<string,string>"), col("metric")
    )
    lines = (
        select_series(samples.filter(period.covers("ts")))
        .groupBy(*SERIES_KEY)
        .agg(
            latest_point()["value"].alias("last_value"),
            F.max("value").alias("max_value"),
        )
        .withColumn("legend", coalesce(render_legend(template, "labels"), "metric"))
    )
    return format_label_column(lines).select(
        *SERIES_KEY, "legend", "last_value", "max_value"
    )


def get_gauge_colours(
    samples: DataFrame,
    period: TimeRange,
    *,
    gauges: Mapping[str, ColourScale] = GAUGE_SCALES
) -> DataFrame:
    """Return each server's gauges, coloured by the worst of their series' latest values."""
    low_is_bad = col("metric").isin(
        [name for name in gauges if gauges[name].low_is_bad]
    )
    worst_value = when(low_is_bad, F.min("latest.value")).otherwise(
        F.max("latest.value")
    )
    return (
        select_series(samples.filter(period.covers("ts")), gauges)
        .groupBy(*SERIES_KEY)
        .agg(latest_point().alias("latest"))
        .groupBy("instance", "metric")
        .agg(worst_value.alias("value"), F.max("latest.ts").alias("last_ts"))
        .select(
            "instance", "metric", "value", threshold_colour("metric", gauges), "last_ts"
        )
    )


def threshold_colour(
    key_column: str, scales: Mapping[str | int, ColourScale]
) -> Column:
    """Map `value` to a `colour` using the scale keyed by `key_column`, or null if none matches."""
    cases = (
        when(col(key_column) == key, scales[key].colour(col("value"))) for key in scales
    )
    return coalesce(*cases, lit(None).cast("string")).alias("colour")


def _top_k_per_step(series: DataFrame, sort_column: str, k: int) -> DataFrame:
    return top_k(
        series, [desc(sort_column), asc("instance"), asc("labels")], k, per=["step_ts"]
    )
