"""Scan, cache and size reports for PostgreSQL tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from tallyglass.functions.numbers import (
    null_to_zero,
    ratio,
    rounded_percent,
    widen_to_decimal,
)
from tallyglass.functions.text import format_bytes
from tallyglass.operators.sorting import asc, desc
from tallyglass.operators.windows import group_sum, with_window_measures, running_sum
from tallyglass.plans.telemetry.snapshots import (
    SNAPSHOT_KEY,
    filter_postgres,
    rank_within_snapshot,
    top_k_per_snapshot,
)

TABLE_KEY = ("database_id", "object_id")
_TABLE_SORT_ORDER = tuple(map(asc, TABLE_KEY))


def full_name() -> Column:
    """Return the schema-qualified table name, or null if either part is null."""
    return concat("schema_name", lit("."), "table_name").alias("full_name")


def get_scan_health(tables: DataFrame, *, most_scanned: int | None = None) -> DataFrame:
    """Return scan, dead row and maintenance stats per table, ranked by rows read sequentially.

    `dead_pct` is relative to live rows, so it can exceed 100. If `most_scanned` is set, each
    snapshot is limited to that many tables, and tables with no sequential scans are excluded.
    """
    dead_percent = rounded_percent("n_dead_tup", "n_live_tup").cast("decimal(24,2)")
    scan_stats = filter_postgres(tables).select(
        *SNAPSHOT_KEY,
        *TABLE_KEY,
        full_name(),
        "seq_scan",
        "seq_tup_read",
        "idx_scan",
        "idx_tup_fetch",
        col("n_live_tup").alias("live_rows"),
        col("n_dead_tup").alias("dead_rows"),
        dead_percent.alias("dead_pct"),
        "last_vacuum",
        "last_autovacuum",
        "last_analyze",
    )
    sort_order = [desc("seq_tup_read", nulls_first=True), *_TABLE_SORT_ORDER]
    if most_scanned is None:
        return rank_within_snapshot(scan_stats, TABLE_KEY, sort_order)
    return top_k_per_snapshot(
        scan_stats.filter(col("seq_scan") > 0), sort_order, most_scanned
    )


def get_table_cache_hit_ratio(tables: DataFrame) -> DataFrame:
    """Return the cache hit percentage of each accessed table, with the server-wide hit ratio."""
    counters = _select_block_counters(tables)
    hits = widen_to_decimal("heap_blks_hit")
    reads = widen_to_decimal("heap_blks_read")
    was_accessed = hits + reads > 0
    # Server totals must include every table, so filter on `was_accessed` only after the window.
    with_totals = with_window_measures(
        counters.distinct(),
        {
            "rank": running_sum(when(was_accessed, 1)),
            "server_hits": group_sum(hits),
            "server_reads": group_sum(reads),
        },
        [desc("heap_blks_read"), *_TABLE_SORT_ORDER],
        per=SNAPSHOT_KEY,
        spread_like=counters,
        compute_once=True,
    )
    server_blocks = col("server_hits") + col("server_reads")
    return with_totals.filter(was_accessed).select(
        *SNAPSHOT_KEY,
        *TABLE_KEY,
        col("rank").cast("int"),
        "full_name",
        "heap_blks_read",
        "heap_blks_hit",
        rounded_percent(hits, hits + reads)
        .try_cast("decimal(22,2)")
        .alias("cache_hit_pct"),
        ratio("server_hits", server_blocks).alias("server_hit_ratio"),
    )


def overall_cache_hit(tables: DataFrame) -> DataFrame:
    """Return the heap block cache hit ratio across all tables in each snapshot."""
    hits, reads = (
        null_to_zero(F.sum(widen_to_decimal(name)))
        for name in ("heap_blks_hit", "heap_blks_read")
    )
    counters = _select_block_counters(tables).drop("full_name").distinct()
    return counters.groupBy(*SNAPSHOT_KEY).agg(
        ratio(hits, hits + reads).alias("hit_ratio")
    )


def get_table_sizes(tables: DataFrame) -> DataFrame:
    """Return human-readable total, table and index sizes per table, ranked largest first."""
    size_stats = filter_postgres(tables).select(
        *SNAPSHOT_KEY,
        *TABLE_KEY,
        full_name(),
        "total_bytes",
        "table_bytes",
        "n_live_tup",
    )
    return rank_within_snapshot(
        size_stats,
        TABLE_KEY,
        [desc("total_bytes", nulls_first=True), *_TABLE_SORT_ORDER],
    ).select(
        *SNAPSHOT_KEY,
        *TABLE_KEY,
        "rank",
        "full_name",
        format_bytes("total_bytes").alias("total_size"),
        format_bytes("table_bytes").alias("table_size"),
        format_bytes(
            widen_to_decimal("total_bytes") - widen_to_decimal("table_bytes")
        ).alias("index_size"),
        col("n_live_tup").alias("live_rows"),
    )


def _select_block_counters(tables: DataFrame) -> DataFrame:
    counter_cols = ("heap_blks_read", "heap_blks_hit")
    return filter_postgres(tables).select(
        *SNAPSHOT_KEY, *TABLE_KEY, full_name(), *counter_cols
    )
