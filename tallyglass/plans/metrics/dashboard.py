"""Evaluate all panels of a dashboard in one batch.

Panel definitions form a small lookup table that is joined to the series, so the samples are scanned
once for gauges and once for counters, regardless of the number of panels.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    max_by,
)

from tallyglass.functions.constants import create_literal_df
from tallyglass.functions.labels import (
    render_legend,
    sorted_label_entries,
    format_labels,
)
from tallyglass.functions.numbers import null_to_zero
from tallyglass.operators.series import TimeRange, align_to_steps, select_series
from tallyglass.operators.sorting import asc, desc, top_k
from tallyglass.plans.metrics.monitoring import (
    threshold_colour,
    aggregated_value,
    has_matching_labels,
    compute_rates_on_grid,
)
from tallyglass.plans.metrics.panels import Panel

_LINE_KEY = ("panel_id", "line_id")
_LINE_SCHEMA = """panel_id int, line_id int, section string, title string, kind string,
    metric string, legend string, rate boolean, match map<string,string>, top int, combine string"""


class Dashboard:
    """Panels grouped by section. Panel IDs and per-panel line IDs start at 1, in display order."""

    def __init__(self, sections: Mapping[str, Sequence[Panel]]):
        panels = [
            (section, panel) for section in sections for panel in sections[section]
        ]
        self._scales = {
            panel_id: panel.scale
            for panel_id, (_, panel) in enumerate(panels, 1)
            if panel.scale
        }
        self._lines = [
            {"panel_id": panel_id, "line_id": line_id, "section": section}
            | {"title": panel.title, "kind": panel.kind, **asdict(line)}
            for panel_id, (section, panel) in enumerate(panels, 1)
            for line_id, line in enumerate(panel.lines, 1)
        ]

    def series_values(self, samples: DataFrame, grid: TimeRange) -> DataFrame:
        """Return the value or rate at each step for every series used by a panel."""
        gauges, counters = (
            select_series(
                samples,
                {line["metric"] for line in self._lines if line["rate"] == is_rate},
            )
            for is_rate in (False, True)
        )
        gauge_values = (
            align_to_steps(gauges, grid)
            .drop("sample_ts")
            .withColumn("rate", lit(False))
        )
        counter_rates = compute_rates_on_grid(counters, grid).withColumns(
            {"value": col("rate"), "rate": lit(True)}
        )
        return gauge_values.unionByName(counter_rates.drop("sample_count"))

    def points(self, values: DataFrame, *, per_server: bool) -> DataFrame:
        """Return every point plotted by the panels, with its legend and colour.

        Aggregations and top-k rankings are fleet-wide, or per server if `per_server` is set.
        """
        lines = self._line_table(values.sparkSession)
        matched = values.join(broadcast(lines), ["metric", "rate"]).filter(
            has_matching_labels()
        )
        group_keys = [
            *_LINE_KEY,
            "legend",
            "step_ts",
            *(["instance"] if per_server else []),
        ]

        passthrough = matched.filter(isnull("combine") & isnull("top"))
        aggregated = (
            matched.filter(isnotnull("combine"))
            .groupBy(*group_keys, "combine")
            .agg(aggregated_value().alias("value"))
        )
        max_k = max((line["top"] or 1 for line in self._lines), default=1)
        sort_order = [desc("value"), asc("instance"), asc("labels")]
        ranked = top_k(
            matched.filter(isnotnull("top")), sort_order, max_k, per=group_keys
        )
        return (
            passthrough.unionByName(aggregated, allowMissingColumns=True)
            .unionByName(ranked.filter(col("rank") <= col("top")).drop("rank"))
            .withColumn("labels", coalesce("labels", array()))
            .withColumn("legend", render_legend("legend", "labels"))
            .select(
                *_LINE_KEY,
                "instance",
                map_from_entries("labels").alias("labels"),
                "legend",
                "step_ts",
                "value",
                threshold_colour("panel_id", self._scales),
            )
        )

    def legends(self, points: DataFrame) -> DataFrame:
        """Return one row per plotted series, plus a placeholder row for each line with no data."""
        series_stats = (
            points.groupBy(
                *_LINE_KEY,
                "instance",
                sorted_label_entries("labels").alias("labels"),
                "legend",
            )
            .agg(
                count("*").alias("points"),
                max_by("value", "step_ts").alias("value"),
                F.max("value").alias("max_value"),
            )
            .withColumn("colour", threshold_colour("panel_id", self._scales))
        )
        lines = self._line_table(points.sparkSession).drop("legend")
        empty_lines = lines.join(
            points.select(*_LINE_KEY).distinct(), list(_LINE_KEY), "anti"
        )
        return (
            series_stats.join(broadcast(lines), list(_LINE_KEY))
            .unionByName(empty_lines, allowMissingColumns=True)
            .select(
                *_LINE_KEY,
                "section",
                "title",
                "kind",
                "metric",
                "instance",
                format_labels("labels").alias("labels"),
                "legend",
                null_to_zero("points").alias("points"),
                col("value").alias("last_value"),
                "max_value",
                "colour",
            )
        )

    def _line_table(self, spark: SparkSession) -> DataFrame:
        return create_literal_df(spark, self._lines, _LINE_SCHEMA)
