"""The most expensive statements and plans per snapshot. SQL Server timings are in microseconds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    ltrim,
    struct,
    translate,
    when,
)

from tallyglass.functions import ColumnOrName
from tallyglass.functions.numbers import (
    ratio,
    rounded_percent,
    rounded_ratio,
    truncated_ratio,
    widen_to_decimal,
)
from tallyglass.functions.text import contains_any, truncate_text, utf16_slice
from tallyglass.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    shift_time,
)
from tallyglass.operators.sorting import asc, desc, top_k_distinct
from tallyglass.operators.windows import with_window_measures, row_number, lag
from tallyglass.plans.telemetry.snapshots import (
    SNAPSHOT_KEY,
    filter_postgres,
    filter_sqlserver,
    top_k_per_snapshot,
    with_database_name,
)
from tallyglass.scratch import materialize

_METRIC_DECIMAL_TYPE = "decimal(22,2)"


def top_statements(
    statements: DataFrame, *, k: int = 20, text_length: int = 100
) -> DataFrame:
    """Return the top `k` PostgreSQL statements by total time, with their cache hit percentage."""
    timing_cols = {
        "total_ms": "total_exec_time",
        "avg_ms": "mean_exec_time",
        "stddev_ms": "stddev_exec_time",
    }
    candidates_df = filter_postgres(statements).select(
        *SNAPSHOT_KEY,
        "query_id",
        "execution_count",
        *timing_cols.values(),
        "row_count",
        "shared_blks_hit",
        "shared_blks_read",
        truncate_text("query_text", text_length).alias("query_text"),
    )
    total_blocks = widen_to_decimal("shared_blks_hit") + widen_to_decimal(
        "shared_blks_read"
    )
    sort_order = [desc("total_exec_time", nulls_first=True), asc("query_id")]
    return top_k_per_snapshot(candidates_df, sort_order, k).select(
        *SNAPSHOT_KEY,
        "rank",
        "query_id",
        col("execution_count").alias("calls"),
        *(
            col(source_col).try_cast(_METRIC_DECIMAL_TYPE).alias(name)
            for name, source_col in timing_cols.items()
        ),
        "row_count",
        rounded_percent("shared_blks_hit", total_blocks)
        .try_cast(_METRIC_DECIMAL_TYPE)
        .alias("cache_hit_pct"),
        "query_text",
    )


def slowest_by_total(
    statements: DataFrame, *, k: int = 10, recent_k: int = 3, own_text: bool = False
) -> DataFrame:
    """Rank SQL Server statements by total elapsed time, overall and among those run in the last hour.

    `query_text` is the truncated batch text, or the truncated statement text if `own_text` is set.
    """
    if own_text:
        statements = statements.withColumn(
            "query_text", coalesce(_statement_text(), "query_text")
        )
    is_overall_scope = col("scope") == "all"
    ran_in_last_hour = col("last_execution_time") > shift_time("snapshot_ts", -HOUR)
    scopes = when(ran_in_last_hour, lit(["all", "last_hour"])).otherwise(lit(["all"]))
    candidates_df = _select_statement_timings(statements).withColumn(
        "scope", explode(scopes)
    )
    sort_order = [desc("total_elapsed_time"), asc("query_id")]
    ranked_df = top_k_distinct(
        candidates_df, sort_order, max(k, recent_k), per=[*SNAPSHOT_KEY, "scope"]
    )
    query_text = when(is_overall_scope, col("query_text")).otherwise(
        truncate_text("query_text", 100)
    )
    return ranked_df.filter(
        col("rank") <= when(is_overall_scope, k).otherwise(recent_k)
    ).select(
        *SNAPSHOT_KEY,
        "scope",
        "rank",
        "query_id",
        query_text.alias("query_text"),
        "execution_count",
        _convert_units("total_elapsed_time", 1_000_000).alias("total_sec"),
        *_mean_and_max_ms(),
        "last_execution_time",
    )


def slowest_by_mean(
    statements: DataFrame, *, k: int = 10, runs_above: int = 5
) -> DataFrame:
    """Return the top `k` frequently executed SQL Server statements by mean elapsed time."""
    frequent_df = _select_statement_timings(statements).filter(
        col("execution_count") > runs_above
    )
    return top_k_per_snapshot(
        frequent_df, [desc("mean_elapsed_time"), asc("query_id")], k
    ).select(
        *SNAPSHOT_KEY,
        "rank",
        "query_id",
        "query_text",
        "execution_count",
        *_mean_and_max_ms(),
        "last_execution_time",
    )


def heaviest_io(statements: DataFrame, *, k: int = 10) -> DataFrame:
    """Return the top `k` SQL Server statements by total logical reads, with I/O per execution."""
    io_metrics = ("logical_reads", "physical_reads", "logical_writes")
    candidates_df = _select_cached_statements(
        statements, *(f"total_{metric}" for metric in io_metrics)
    )
    return top_k_per_snapshot(
        candidates_df, [desc("total_logical_reads"), asc("query_id")], k
    ).select(
        *SNAPSHOT_KEY,
        "rank",
        "query_id",
        "query_text",
        "execution_count",
        *(
            _per_execution(f"total_{metric}").alias(f"avg_{metric}")
            for metric in io_metrics
        ),
    )


def statement_metrics(
    statements: DataFrame, servers: DataFrame, *, k: int = 20
) -> DataFrame:
    """Return the top `k` executed SQL Server statements by mean time, extracted from their batches."""
    single_line_text = translate(
        truncate_text(ltrim(_statement_text()), 100), "\r\n", "  "
    )
    executed_df = (
        filter_sqlserver(statements)
        .filter((col("execution_count") > 0) & isnotnull("query_text"))
        .select(
            *SNAPSHOT_KEY,
            "query_id",
            "database_id",
            single_line_text.alias("query_text"),
            _per_execution("total_elapsed_time").alias("avg_elapsed_time_us"),
            _per_execution("total_worker_time").alias("avg_cpu_time_us"),
            _per_execution("total_logical_reads").alias("avg_logical_reads"),
            "execution_count",
        )
    )
    slowest_df = top_k_per_snapshot(
        executed_df, [desc("avg_elapsed_time_us"), asc("query_id")], k
    )
    return with_database_name(slowest_df, servers, default="unknown").drop(
        "database_id"
    )


def scanning_plans(servers: DataFrame, statements: DataFrame) -> DataFrame:
    """Find cached plans with a table or index scan, one row per statement, slowest first."""
    plan_key = [*SNAPSHOT_KEY, "plan_handle"]
    scan_plans_df = materialize(
        servers.select(*SNAPSHOT_KEY, inline("cached_plans"))
        .filter(
            isnotnull("query_text")
            & contains_any("query_plan", "TableScan", "IndexScan")
        )
        .select(
            *plan_key,
            "usecounts",
            "size_in_bytes",
            truncate_text("query_text", 500).alias("query_text"),
        )
        .distinct()
    )
    timings_df = statements.filter(isnotnull("plan_handle")).select(
        *plan_key, "query_id", "total_elapsed_time"
    )
    # Spark can split a skewed key (a plan with many statements) in an inner join, but not a left join.
    matched_df = scan_plans_df.join(timings_df.distinct(), plan_key)
    unmatched_df = scan_plans_df.join(
        timings_df.select(plan_key).distinct(), plan_key, "anti"
    )
    ranked_df = with_window_measures(
        matched_df.unionByName(unmatched_df, allowMissingColumns=True),
        {"rank": row_number()},
        [desc("total_elapsed_time"), asc("plan_handle"), asc("query_id")],
        per=SNAPSHOT_KEY,
        spread_like=timings_df,
    )
    return ranked_df.select(
        *SNAPSHOT_KEY,
        col("rank").cast("int"),
        "plan_handle",
        "query_id",
        col("usecounts").alias("exec_count"),
        _convert_units("size_in_bytes", 1024).alias("size_kb"),
        ratio("total_elapsed_time", 1_000_000).alias("total_sec"),
        "query_text",
    )


def compute_interval_load(statements: DataFrame) -> DataFrame:
    """Compute each statement's call and time deltas since the last snapshot that contained it.

    A decrease in either counter indicates a counter reset, so the current values are the deltas.
    """
    total_ms = when(col("engine") == "postgres", col("total_exec_time")).otherwise(
        ratio("total_elapsed_time", 1000)
    )
    counters_df = statements.select(
        *SNAPSHOT_KEY, "query_id", "execution_count", total_ms.alias("total_ms")
    )
    with_previous_df = with_window_measures(
        counters_df.distinct(),
        {"before": lag(struct("snapshot_ts", "execution_count", "total_ms"))},
        [asc("snapshot_ts")],
        per=["instance", "query_id"],
        spread_like=counters_df,
    ).filter(isnotnull("before"))

    def has_decreased(counter: str) -> Column:
        return (col(counter) < col("before")[counter]).eqNullSafe(True)

    was_reset = has_decreased("execution_count") | has_decreased("total_ms")

    def compute_delta(counter: str) -> Column:
        return col(counter) - when(was_reset, 0).otherwise(col("before")[counter])

    calls = compute_delta("execution_count")
    elapsed_ms = compute_delta("total_ms")
    interval_minutes = micros_between("before.snapshot_ts", "snapshot_ts") / to_micros(
        MINUTE
    )
    return with_previous_df.select(
        *SNAPSHOT_KEY,
        "query_id",
        col("before.snapshot_ts").alias("previous_ts"),
        was_reset.alias("was_reset"),
        calls.alias("calls"),
        elapsed_ms.alias("elapsed_ms"),
        ratio(elapsed_ms, calls).alias("avg_ms"),
        ratio(calls, interval_minutes).alias("calls_per_minute"),
    )


def _select_cached_statements(
    statements: DataFrame, *metric_cols: ColumnOrName
) -> DataFrame:
    """Select the SQL Server statements whose text is still cached, with the given metric columns."""
    query_text = truncate_text("query_text", 200).alias("query_text")
    cached_statements_df = filter_sqlserver(statements).filter(isnotnull("query_text"))
    return cached_statements_df.select(
        *SNAPSHOT_KEY, "query_id", query_text, "execution_count", *metric_cols
    )


def _select_statement_timings(statements: DataFrame) -> DataFrame:
    return _select_cached_statements(
        statements,
        "total_elapsed_time",
        _per_execution("total_elapsed_time").alias("mean_elapsed_time"),
        "max_elapsed_time",
        "last_execution_time",
    )


def _mean_and_max_ms() -> list[Column]:
    return [
        _convert_units("mean_elapsed_time", 1000).alias("avg_ms"),
        _convert_units("max_elapsed_time", 1000).alias("max_ms"),
    ]


def _statement_text() -> Column:
    return utf16_slice("query_text", "statement_start_offset", "statement_end_offset")


def _per_execution(total_col: str) -> Column:
    return truncated_ratio(total_col, "execution_count")


def _convert_units(counter: str, divisor: int) -> Column:
    return rounded_ratio(counter, divisor, 2).cast(_METRIC_DECIMAL_TYPE)
