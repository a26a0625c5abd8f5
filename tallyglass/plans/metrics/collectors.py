"""Turning snapshot reports into metric rows, and metric rows into points of one table."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, concat, desc, lit, replace, row_number

from tallyglass.functions.labels import drop_labels, labels_from_columns, add_labels
from tallyglass.operators.joins import union_all
from tallyglass.operators.series import SERIES_KEY, has_value, deduplicate_points
from tallyglass.operators.skew import salt_bucket_count
from tallyglass.plans.telemetry.indexes import missing_index_impact
from tallyglass.plans.telemetry.servers import buffer_pool_usage
from tallyglass.plans.telemetry.sessions import get_session_totals, sessions_by_status
from tallyglass.plans.telemetry.snapshots import SNAPSHOT_KEY
from tallyglass.plans.telemetry.statements import statement_metrics
from tallyglass.plans.telemetry.waits import wait_metrics
from tallyglass.sources.layouts import PARTITION_COLUMN, PartitionLayout

# The columns of metric rows that become labels, and the labels that every point gets.
LABEL_COLUMNS = ("db_name", "query_text", "status", "wait_type", "table_name")
STATIC_LABELS = {"env": "lab"}


def query_rows(statements: DataFrame, servers: DataFrame) -> DataFrame:
    """Four metrics for each of a snapshot's slowest statements."""
    return _unpivot_metrics(
        statement_metrics(statements, servers),
        "query",
        [
            "avg_elapsed_time_us",
            "avg_cpu_time_us",
            "avg_logical_reads",
            "execution_count",
        ],
        keys=["query_id"],
        details=["db_name", "query_text"],
    )


def session_rows(sessions: DataFrame) -> DataFrame:
    """User sessions by status, blocked requests and open transactions of each snapshot."""
    by_status = _unpivot_metrics(
        sessions_by_status(sessions), "sessions", ["count"], details=["status"]
    )
    totals = _unpivot_metrics(
        get_session_totals(sessions),
        "sessions",
        ["blocked_requests", "open_transactions"],
    )
    return by_status.unionByName(totals, allowMissingColumns=True)


def wait_rows(servers: DataFrame) -> DataFrame:
    """Three metrics for each of a snapshot's largest non-idle waits."""
    figures = ["wait_time_ms", "waiting_tasks_count", "avg_wait_ms"]
    return _unpivot_metrics(
        wait_metrics(servers), "wait_stats", figures, keys=["wait_type"]
    )


def buffer_rows(servers: DataFrame) -> DataFrame:
    """The buffer pool memory of each database in each snapshot."""
    return _unpivot_metrics(
        buffer_pool_usage(servers),
        "buffer_pool",
        ["usage_kb"],
        keys=["database_id"],
        details=["db_name"],
    )


def index_rows(tables: DataFrame, servers: DataFrame) -> DataFrame:
    """Two metrics for each of a snapshot's most promising missing indexes."""
    return _unpivot_metrics(
        missing_index_impact(tables, servers),
        "index.missing",
        ["avg_user_impact", "user_seeks"],
        keys=["rank"],
        details=["index_handle", "db_name", "table_name"],
    )


def to_samples(rows: DataFrame) -> DataFrame:
    """Metric rows in the shape of scraped samples, with their non-null attributes as labels."""
    labels = labels_from_columns(
        [name for name in LABEL_COLUMNS if name in rows.columns]
    )
    return rows.select(
        "instance",
        "metric",
        labels.alias("labels"),
        col("snapshot_ts").alias("ts"),
        col("value").cast("double"),
    )


def merge_samples(
    scraped: DataFrame,
    collected: Iterable[DataFrame],
    static_labels: Mapping[str, str],
    layout: PartitionLayout,
) -> DataFrame:
    """Samples from several sources as points, with only the greatest of a series and time.

    The points come ready to be written in `layout`. Its shuffle and its sort bring a series'
    values at one time together, so folding them needs neither of its own. This runs one job.
    """
    sources = [_preaggregate_hot_keys(_normalize_samples(scraped, static_labels))]
    sources += [_normalize_samples(samples, static_labels) for samples in collected]
    clustered = layout.with_folder(layout.cluster(union_all(sources)))
    points = deduplicate_points(clustered, sorted_by=(PARTITION_COLUMN, *layout.order))
    return _with_common_labels(points.withColumn("rival", lit(0)), static_labels)


def to_metric_points(rows: DataFrame, static_labels: Mapping[str, str]) -> DataFrame:
    """A point for every metric row that has a value.

    Two rows of a snapshot can have the same labels, as two unnamed databases do. `rival` numbers
    such points from 0, greatest first, so number 0 is the one that `merge` keeps.
    """
    greatest_first = Window.partitionBy(*SERIES_KEY, "ts").orderBy(desc("value"))
    points = _normalize_samples(to_samples(rows), static_labels)
    numbered = points.withColumn("rival", row_number().over(greatest_first) - 1)
    return _with_common_labels(numbered, static_labels)


def _common_labels(static_labels: Mapping[str, str]) -> dict[str, Column]:
    constants = {name: lit(value) for name, value in static_labels.items()}
    return {"host_name": col("instance")} | constants


def _normalize_samples(
    samples: DataFrame, static_labels: Mapping[str, str]
) -> DataFrame:
    """The samples with a value, with underscores for dots in names.

    The labels that every point gets tell no series apart, so they stay out of the shuffle.
    """
    return samples.filter(has_value()).withColumns(
        {
            "metric": replace("metric", lit("."), lit("_")),
            "labels": drop_labels("labels", _common_labels(static_labels)),
        }
    )


def _preaggregate_hot_keys(points: DataFrame) -> DataFrame:
    """Fold those points ahead of the rest that were sent often enough to overload one task."""
    is_hot = salt_bucket_count(points, ["instance", "metric", "ts"]) > 1
    return points.filter(~is_hot).unionByName(deduplicate_points(points.filter(is_hot)))


def _with_common_labels(
    points: DataFrame, static_labels: Mapping[str, str]
) -> DataFrame:
    """Points with `host_name` and the static labels, in place of any labels of those names."""
    return points.withColumn(
        "labels", add_labels("labels", _common_labels(static_labels))
    )


def _unpivot_metrics(
    report: DataFrame,
    family: str,
    figures: Sequence[str],
    *,
    keys: Sequence[str] = (),
    details: Sequence[str] = (),
) -> DataFrame:
    """One row for each figure of each report row, named `sqlserver.<family>.<figure>`."""
    metric = concat(lit(f"sqlserver.{family}."), "figure").alias("metric")
    rows = report.unpivot(
        [*SNAPSHOT_KEY, *keys, *details], list(figures), "figure", "value"
    )
    return rows.select(*SNAPSHOT_KEY, *keys, metric, *details, "value")
