"""Workload and latency reports for the fleet. Input samples may contain duplicates."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    ceil,
    col,
    count,
    desc_nulls_last,
    floor,
    grouping,
    isnotnull,
    percentile_approx,
    struct,
    when,
)

from tallyglass.functions.numbers import ratio
from tallyglass.functions.sql_text import masked_statement
from tallyglass.functions.times import HOUR, MINUTE, floor_time
from tallyglass.operators.sorting import asc, desc
from tallyglass.operators.windows import (
    group_sum,
    with_window_measures,
    row_number,
    running_sum,
)
from tallyglass.scratch import materialize

_PROFILE_KEY = ("hour_start", "statement")
_P95 = 0.95

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def workload_profile(samples: DataFrame, *, period: timedelta = HOUR) -> DataFrame:
    """Aggregate calls, duration, exact p95 and row counts per masked statement and period.

    The percentile is computed from cumulative counts of distinct durations, so no single task has
    to hold all the durations of a high-volume statement.
    """
    metric_cols = ("duration_ms", "rows_examined", "rows_returned")
    by_duration = materialize(
        _mask_statements(samples, period, *metric_cols)
        .distinct()
        .groupBy(*_PROFILE_KEY, "duration_ms")
        .agg(
            count("*").alias("calls"),
            count("duration_ms").alias("timed"),
            F.sum("rows_examined").alias("rows_examined"),
            F.sum("rows_returned").alias("rows_returned"),
        )
    )
    cumulative_counts = with_window_measures(
        by_duration,
        {"timed_so_far": running_sum("timed"), "timed_in_all": group_sum("timed")},
        [asc("duration_ms")],
        per=_PROFILE_KEY,
    )
    total_ms = F.sum(col("duration_ms") * col("timed"))
    return cumulative_counts.groupBy(*_PROFILE_KEY).agg(
        F.sum("calls").alias("calls"),
        (F.sum("calls") / (period / MINUTE)).alias("calls_per_minute"),
        total_ms.alias("total_ms"),
        ratio(total_ms, F.sum("timed")).alias("avg_ms"),
        _interpolated_duration(_P95).alias("p95_ms"),
        F.sum("rows_examined").alias("rows_examined"),
        F.sum("rows_returned").alias("rows_returned"),
    )


def server_statement_profile(samples: DataFrame) -> DataFrame:
    """Rank each server's masked statements by total time, with resource usage and top two waits.

    Executions are pre-aggregated by statement and wait type, so even a high-volume statement has
    only a few rows in the window that ranks its waits.
    """
    cost_cols = (
        "cpu_ms",
        "logical_reads",
        "physical_reads",
        "rows_examined",
        "rows_returned",
    )
    statement_key = ("instance", "statement")
    duration = col("duration_ms")
    duration_sort_key = struct(duration, bitwise_not("sample_id").alias("earliness"))
    by_wait_type = (
        _mask_statements(
            samples, HOUR, "instance", "duration_ms", "wait_type", "wait_ms", *cost_cols
        )
        .drop("hour_start")
        .distinct()
        .groupBy(
            *statement_key, when(has_waited(), col("wait_type")).alias("wait_type")
        )
        .agg(
            count("*").alias("calls"),
            count(duration).alias("timed"),
            F.sum(duration).alias("total_ms"),
            F.sum(when(has_waited(), col("wait_ms"))).alias("waited"),
            F.max(when(duration.isNotNull(), duration_sort_key)).alias("slowest"),
            *(F.sum(name).alias(name) for name in cost_cols),
        )
    )

    def get_wait_at_rank(rank: int, name: str) -> tuple[Column, Column]:
        wait_type, wait_ms = (
            F.max(when(col("place") == rank, col(column)))
            for column in (
                "wait_type",
                "waited",
            )
        )
        return wait_type.alias(name), (100 * ratio(wait_ms, F.sum("waited"))).alias(
            f"{name}_pct"
        )

    wait_rank_window = Window.partitionBy(*statement_key).orderBy(
        desc_nulls_last("waited"), "wait_type"
    )
    profile = materialize(
        by_wait_type.withColumn("place", F.row_number().over(wait_rank_window))
        .groupBy(*statement_key)
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("total_ms").alias("total_ms"),
            ratio(F.sum("total_ms"), F.sum("timed")).alias("avg_ms"),
            *(F.sum(name).alias(name) for name in cost_cols),
            bitwise_not(F.max("slowest")["earliness"]).alias("slowest_sample_id"),
            *get_wait_at_rank(1, "top_wait"),
            *get_wait_at_rank(2, "second_wait"),
        )
    )
    sort_order = [desc("total_ms"), asc("statement")]
    ranked = with_window_measures(
        profile, {"rank": row_number()}, sort_order, per=["instance"]
    )
    return ranked.select(
        *statement_key, col("rank").cast("int"), *profile.drop(*statement_key).columns
    )


def build_wait_profile(samples: DataFrame, *, period: timedelta = HOUR) -> DataFrame:
    """Break down wait time by wait type for each masked statement and period."""
    wait_samples = _mask_statements(
        samples.filter(has_waited()), period, "wait_type", "wait_ms"
    ).distinct()
    return compute_wait_shares(wait_samples, *_PROFILE_KEY)


def has_waited() -> Column:
    """Return a predicate matching executions with a non-null wait type and positive wait time."""
    return isnotnull("wait_type") & (col("wait_ms") > 0)


def compute_wait_shares(wait_samples: DataFrame, *group_cols: str) -> DataFrame:
    """Return each wait type's sample count, wait time and percentage of its group's total."""
    by_wait_type = wait_samples.groupBy(*group_cols, "wait_type").agg(
        count("*").alias("samples"), F.sum("wait_ms").alias("wait_ms")
    )
    wait_ms = col("wait_ms").cast("double")
    total_wait_ms = F.sum(wait_ms).over(Window.partitionBy(*group_cols))
    return by_wait_type.withColumn("share_pct", ratio(wait_ms * 100, total_wait_ms))


def slow_query_log(
    samples: DataFrame, *, log_ms: int = 100, plan_ms: int = 200
) -> DataFrame:
    """Return executions taking at least `log_ms`, flagged for plan capture at `plan_ms` or more."""
    duration = col("duration_ms")
    capture_plan = (duration >= plan_ms).alias("capture_plan")
    slow_samples = samples.filter(duration >= log_ms)
    return slow_samples.select(
        "sample_id", "instance", "ts", duration, capture_plan, "sql_text"
    ).distinct()


def compute_latency_percentiles(samples: DataFrame) -> DataFrame:
    """Return average, maximum and approximate p95 duration per server and for the whole fleet."""
    durations = samples.filter(isnotnull("duration_ms")).select(
        "sample_id", "instance", "duration_ms"
    )
    return (
        durations.distinct()
        .rollup("instance")
        .agg(
            when(grouping("instance") == 1, "fleet").otherwise("server").alias("scope"),
            count("*").alias("calls"),
            avg("duration_ms").alias("avg_ms"),
            F.max("duration_ms").alias("max_ms"),
            percentile_approx("duration_ms", _P95, _PERCENTILE_ACCURACY).alias(
                "p95_ms"
            ),
        )
        .filter(col("calls") > 0)
        .select("scope", "instance", "calls", "avg_ms", "max_ms", "p95_ms")
    )


def _mask_statements(
    samples: DataFrame, period: timedelta, *extra_cols: str
) -> DataFrame:
    return samples.filter(isnotnull("sql_text")).select(
        "sample_id",
        floor_time("ts", period).alias("hour_start"),
        masked_statement("sql_text").alias("statement"),
        *extra_cols,
    )


def _interpolated_duration(quantile: float) -> Column:
    """Return an aggregate interpolating the duration at 0-based position `quantile * (n - 1)`."""
    position = (col("timed_in_all") - 1) * quantile
    lower, upper = (
        F.min(when(col("timed_so_far") > index, col("duration_ms"))).cast("double")
        for index in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * F.max(position - floor(position))
