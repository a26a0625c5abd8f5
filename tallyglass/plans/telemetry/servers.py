"""Server-level SQL Server metrics: performance counters, buffer pool usage and overall health.

Counter names are space-padded in the source data and are matched case-insensitively.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    explode,
    isnotnull,
    lower,
    posexplode,
    rtrim,
    sort_array,
    struct,
    transform,
    when,
)

from tallyglass.functions.numbers import ratio
from tallyglass.plans.telemetry.sessions import get_session_totals
from tallyglass.plans.telemetry.snapshots import SNAPSHOT_KEY, with_database_name

# Counters labelled with their own name, and the `cntr_type` of a raw point-in-time value.
KEY_PERF_COUNTERS = (
    "Batch Requests/sec",
    "Page Life Expectancy",
    "Buffer Cache Hit Ratio",
)
RAW_COUNT_TYPE = 65792
PAGE_SIZE_KB = 8

CounterPredicate = Callable[[Column], Column]


def server_counters(servers: DataFrame) -> DataFrame:
    """Return the raw values of the key performance counters, with zero or more rows per label."""
    counter = col("counter")
    label = coalesce(
        when(_is_cpu_counter(counter), "CPU Usage %"),
        *(when(_has_counter_name(name)(counter), name) for name in KEY_PERF_COUNTERS),
    )
    name_fields = ("object_name", "counter_name", "instance_name")
    return (
        servers.select(
            *SNAPSHOT_KEY, posexplode("perf_counters").alias("place", "counter")
        )
        .select(
            *SNAPSHOT_KEY,
            "place",
            label.alias("label"),
            *(rtrim(counter[name]).alias(name) for name in name_fields),
            counter["cntr_value"].alias("value"),
        )
        .filter(isnotnull("label"))
        .distinct()
        .drop("place")
    )


def buffer_hit_ratio(servers: DataFrame) -> DataFrame:
    """Compute each buffer manager's cache hit percentage from its counter and base counter."""

    def filter_buffer_manager_counters(name: str) -> Column:
        return F.filter(
            "perf_counters",
            lambda c: _has_counter_name(name)(c)
            & _normalize_name(c["object_name"]).contains("buffer manager"),
        )

    object_name = col("hits.object_name")
    matching_bases = F.filter(
        "bases",
        lambda base: _normalize_name(base["object_name"])
        == _normalize_name(object_name),
    )
    hit_pct = ratio(col("hits.cntr_value").cast("double") * 100, "base.cntr_value")
    return (
        servers.select(
            *SNAPSHOT_KEY,
            filter_buffer_manager_counters("Buffer cache hit ratio").alias("hits"),
            filter_buffer_manager_counters("Buffer cache hit ratio base").alias(
                "bases"
            ),
        )
        .distinct()
        .withColumn("hits", explode("hits"))
        .withColumn("base", explode(matching_bases))
        .select(
            *SNAPSHOT_KEY,
            rtrim(object_name).alias("object_name"),
            hit_pct.alias("hit_ratio"),
        )
    )


def buffer_pool_usage(servers: DataFrame) -> DataFrame:
    """Compute the buffer pool memory used by each database's cached pages.

    A database's pages are contiguous in the sorted array, so the page count follows from their
    min and max positions. Unlike a row count, this is unaffected by duplicate snapshots, which
    avoids shuffling the page arrays to deduplicate them.
    """
    pages = posexplode(sort_array("buffer_pages.database_id")).alias(
        "place", "database_id"
    )
    page_count = (F.max("place") - F.min("place")).cast("bigint") + 1
    usage_df = (
        servers.select(*SNAPSHOT_KEY, pages)
        .groupBy(*SNAPSHOT_KEY, "database_id")
        .agg((page_count * PAGE_SIZE_KB).alias("usage_kb"))
    )
    return with_database_name(usage_df, servers, default="ResourceDB")


def server_health(sessions: DataFrame, servers: DataFrame) -> DataFrame:
    """Return one row per snapshot in either input, with session totals and three raw counters."""

    def is_deadlock_total(counter: Column) -> Column:
        is_total = _normalize_name(counter["instance_name"]) == "_total"
        return _has_counter_name("Number of Deadlocks/sec")(counter) & is_total

    counter_predicates = {
        "cpu_counter": _is_cpu_counter,
        "batch_requests": _has_counter_name("Batch Requests/sec"),
        "deadlocks": is_deadlock_total,
    }
    counters_df = servers.select(
        *SNAPSHOT_KEY,
        *(
            _first_counter_value(predicate).alias(name)
            for name, predicate in counter_predicates.items()
        ),
    ).dropDuplicates(list(SNAPSHOT_KEY))
    totals_df = get_session_totals(sessions)
    return totals_df.join(counters_df, list(SNAPSHOT_KEY), "full").fillna(
        0, totals_df.drop(*SNAPSHOT_KEY).columns
    )


def _first_counter_value(predicate: CounterPredicate) -> Column:
    """Return the value of the first matching counter, ordered by name, instance name and value."""
    candidates = transform(
        F.filter("perf_counters", predicate),
        lambda counter: struct(
            _normalize_name(counter["counter_name"]).alias("name"),
            _normalize_name(counter["instance_name"]).alias("instance"),
            counter["cntr_value"].alias("value"),
        ),
    )
    return array_min(candidates)["value"]


def _has_counter_name(name: str) -> CounterPredicate:
    return lambda counter: _normalize_name(counter["counter_name"]) == name.lower()


def _is_cpu_counter(counter: Column) -> Column:
    name_contains_cpu = _normalize_name(counter["counter_name"]).contains("cpu")
    return name_contains_cpu & (counter["cntr_type"] == RAW_COUNT_TYPE)


def _normalize_name(name: Column) -> Column:
    return lower(rtrim(name))
