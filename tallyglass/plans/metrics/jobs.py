"""Entry points that write the metric table and dashboard tables to the store at `target`.

Each `collect_` job returns its metric rows and upserts those with a value into `metric_samples`.
Points with the same series and timestamp are disambiguated by `rival`; the full export writes and
counts only the maximum (`rival` = 0). Collecting a snapshot is idempotent. The store can then be
used as the `source` for the dashboard and for every metric report.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tallyglass.functions.labels import sorted_label_entries
from tallyglass.operators.joins import (
    null_safe_join_condition,
    union_all,
    min_max_filter,
)
from tallyglass.operators.mutations import filter_new_rows
from tallyglass.operators.series import SERIES_KEY, TimeRange
from tallyglass.plans.metrics import collectors
from tallyglass.plans.metrics.collectors import STATIC_LABELS
from tallyglass.plans.metrics.dashboard import Dashboard
from tallyglass.plans.metrics.panels import DASHBOARD, Panel
from tallyglass.plans.metrics.reports import LAST_HOUR, SAMPLES
from tallyglass.plans.telemetry.reports import SERVERS, SESSIONS, STATEMENTS, TABLES
from tallyglass.scratch import materialize
from tallyglass.sources.layouts import PARTITION_COLUMN, PARTITION_LAYOUTS
from tallyglass.sources.store import Store
from tallyglass.sources.tables import is_exported, read_tables

DETAILS = "metric_details"

_POINT = (*SERIES_KEY, "ts", "rival")

Collector = Callable[..., DataFrame]

# Input snapshot tables for each collector.
_INPUTS: Mapping[Collector, tuple[str, ...]] = {
    collectors.query_rows: (STATEMENTS, SERVERS),
    collectors.session_rows: (SESSIONS,),
    collectors.wait_rows: (SERVERS,),
    collectors.buffer_rows: (SERVERS,),
    collectors.index_rows: (TABLES, SERVERS),
}


def collect_query_metrics(
    spark: SparkSession, source: str, target: str | None = None, **options
) -> DataFrame:
    """Collect each snapshot's 20 slowest statements as labelled metric points."""
    return _run_collector(spark, source, target, collectors.query_rows, **options)


def collect_session_metrics(
    spark: SparkSession, source: str, target: str | None = None, **options
) -> DataFrame:
    """Collect each snapshot's sessions by status, blocked requests and open transactions."""
    return _run_collector(spark, source, target, collectors.session_rows, **options)


def collect_wait_metrics(
    spark: SparkSession, source: str, target: str | None = None, **options
) -> DataFrame:
    """Collect each snapshot's top 20 non-idle waits as labelled metric points."""
    return _run_collector(spark, source, target, collectors.wait_rows, **options)


def collect_buffer_metrics(
    spark: SparkSession, source: str, target: str | None = None, **options
) -> DataFrame:
    """Collect each snapshot's cached pages as a memory metric per database."""
    return _run_collector(spark, source, target, collectors.buffer_rows, **options)


def collect_index_metrics(
    spark: SparkSession, source: str, target: str | None = None, **options
) -> DataFrame:
    """Collect each snapshot's 10 highest-impact missing indexes as labelled metric points."""
    return _run_collector(spark, source, target, collectors.index_rows, **options)


def collector_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    labels: Mapping[str, str] = STATIC_LABELS,
) -> DataFrame:
    """Upsert scraped samples and all collector output into the metric table and summarize it."""
    table_names = (SAMPLES, STATEMENTS, SESSIONS, SERVERS, TABLES)
    tables = dict(
        zip(table_names, read_tables(spark, source, *table_names, checked=True))
    )
    collected = (
        collectors.to_samples(collect(*map(tables.get, input_names)))
        for collect, input_names in _INPUTS.items()
    )
    store = Store(spark, target)
    points = collectors.merge_samples(
        tables[SAMPLES], collected, labels, PARTITION_LAYOUTS[SAMPLES]
    )
    _upsert_points(store, points, clustered=True)
    return (
        store.read(SAMPLES)
        .filter(col("rival") == 0)
        .groupBy("instance", "metric")
        .agg(
            count_distinct(sorted_label_entries("labels")).alias("series_count"),
            count("*").alias("point_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum("value").alias("value_sum"),
        )
    )


def dashboard_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    period: TimeRange = LAST_HOUR,
    sections: Mapping[str, Sequence[Panel]] = DASHBOARD,
    per_server: bool = False,
) -> DataFrame:
    """Evaluate every panel, overwrite `panel_points` and `panel_legends`, and return the legends.

    Also includes the less frequently scraped `metric_details` table if it has been exported.
    """
    dashboard = Dashboard(sections)
    table_names = (
        [SAMPLES, DETAILS] if is_exported(spark, source, DETAILS) else [SAMPLES]
    )
    samples = union_all(read_tables(spark, source, *table_names, checked=True))
    values = materialize(dashboard.series_values(samples, period))
    with Store(spark, target).change() as txn:
        points = txn.replace(
            "panel_points", dashboard.points(values, per_server=per_server)
        )
        return txn.replace("panel_legends", dashboard.legends(points.result())).result()


def _run_collector(
    spark: SparkSession,
    source: str,
    target: str | None,
    collect: Collector,
    *,
    labels: Mapping[str, str] = STATIC_LABELS,
) -> DataFrame:
    metric_rows = materialize(
        collect(*read_tables(spark, source, *_INPUTS[collect], checked=True))
    )
    _upsert_points(
        Store(spark, target), collectors.to_metric_points(metric_rows, labels)
    )
    return metric_rows


def _upsert_points(store: Store, points: DataFrame, *, clustered: bool = False) -> None:
    """Insert new points, and update existing points when the incoming value is greater."""
    cluster = PARTITION_LAYOUTS[SAMPLES].cluster
    if SAMPLES not in store.tables:
        store.publish(SAMPLES, points if clustered else cluster(points))
        return
    points = materialize(points.drop(PARTITION_COLUMN))
    existing = store.read(SAMPLES).filter(min_max_filter(points, "ts"))
    update_condition = null_safe_join_condition(
        "new", "stored", _POINT, points.schema
    ) & (col("new.value") > col("stored.value"))
    updates = points.alias("new").join(
        existing.alias("stored"), update_condition, "semi"
    )
    with store.change() as txn:
        txn.append(SAMPLES, cluster(filter_new_rows(points, existing, _POINT)))
        if not updates.isEmpty():
            txn.upsert(SAMPLES, updates, _POINT)
    store.fold_large_upserts()
