"""Streaming rollups and counter rates for metric samples."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, unix_micros

from tallyglass.functions.constants import empty_df_like
from tallyglass.functions.numbers import truncated_ratio
from tallyglass.functions.times import (
    MINUTE,
    floor_time,
    to_interval_string,
    to_micros,
    shift_time,
)
from tallyglass.operators.series import (
    RATE_WINDOW,
    SERIES_KEY,
    STEP,
    latest_point,
    rate_step_bounds,
    compute_rates,
    select_series,
    format_label_column,
)
from tallyglass.plans.metrics.monitoring import select_counter_points
from tallyglass.plans.metrics.reports import SAMPLES
from tallyglass.scratch import materialize
from tallyglass.sources.store import Change, Store
from tallyglass.streaming.runner import (
    TriggerConfig,
    upsert_stream_aggregates,
    write_stream_to_store,
)

COUNTER_POINTS = "counter_points"
COUNTER_RATES = "counter_rates"

# Stored points are partitioned into time buckets of this width.
_BUCKET = 15 * MINUTE


def stream_metric_windows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    interval: timedelta = MINUTE,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the last, minimum and maximum value of each series per tumbling window."""
    points = select_series(pace.read(spark, source, SAMPLES))
    rollup_df = (
        points.groupBy(*SERIES_KEY, F.window("ts", to_interval_string(interval)))
        .agg(
            latest_point().alias("latest"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .select(
            *SERIES_KEY,
            col("window.start").alias("window_start"),
            col("latest.ts").alias("last_ts"),
            col("latest.value").alias("last_value"),
            "min_value",
            "max_value",
        )
    )
    store = Store(spark, target)
    key_columns = [*SERIES_KEY, "window_start"]
    return format_label_column(
        upsert_stream_aggregates(store, "metric_windows", rollup_df, key_columns, pace)
    )


def stream_counter_rate(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    window: timedelta = RATE_WINDOW,
    step: timedelta = STEP,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the per-second rate of every counter, correcting for late-arriving samples.

    A late sample changes the deltas before and after it, so the points are persisted in a table.
    Each micro-batch recomputes only the affected steps and reads only the time buckets around them.
    """
    store = Store(spark, target)

    def upsert_rates(change: Change, batch_df: DataFrame) -> None:
        bucketed_df = batch_df.withColumn(
            "bucket", _time_bucket_id(col("ts")).cast("string")
        )
        new_points = change.append(COUNTER_POINTS, bucketed_df).result()
        if COUNTER_POINTS in store.tables:
            updated_rates = _recompute_affected_rates(
                new_points, store.read(COUNTER_POINTS), window, step
            )
        else:
            updated_rates = compute_rates(new_points, window, step)
        change.upsert(COUNTER_RATES, updated_rates, [*SERIES_KEY, "step_ts"])

    points = select_counter_points(pace.read(spark, source, SAMPLES))
    write_stream_to_store(store, COUNTER_RATES, points, upsert_rates, pace)
    if COUNTER_RATES not in store.tables:
        return format_label_column(compute_rates(empty_df_like(points), window, step))
    return format_label_column(store.read(COUNTER_RATES))


def _recompute_affected_rates(
    new_points: DataFrame, stored_points: DataFrame, window: timedelta, step: timedelta
) -> DataFrame:
    """Recompute rates over the range of steps affected by new points, per series and bucket."""
    first_step, last_step = rate_step_bounds(window, step)
    lookback_start = shift_time("first", -window)
    affected_ranges = materialize(
        new_points.groupBy(*SERIES_KEY, "bucket")
        .agg(F.min(first_step).alias("first"), F.max(last_step).alias("last"))
        .withColumn(
            "bucket",
            explode(
                sequence(_time_bucket_id(lookback_start), _time_bucket_id(col("last")))
            ),
        )
        .withColumn("bucket", col("bucket").cast("string"))
    )
    # Safe to collect: bucket count scales with the batch's time span (96 per day), not its rows.
    buckets = [
        row.bucket for row in affected_ranges.select("bucket").distinct().collect()
    ]
    neighboring_points = (
        stored_points.filter(col("bucket").isin(buckets))
        .join(affected_ranges, [*SERIES_KEY, "bucket"])
        .filter(col("ts").between(lookback_start, col("last")))
        .drop("first", "last")
    )
    is_affected = [
        *(col(f"rates.{name}") == col(f"touched.{name}") for name in SERIES_KEY),
        _time_bucket_id(col("step_ts")).cast("string") == col("bucket"),
        col("step_ts").between(col("first"), col("last")),
    ]
    recomputed_rates = compute_rates(
        new_points.unionByName(neighboring_points), window, step
    ).alias("rates")
    return recomputed_rates.join(affected_ranges.alias("touched"), is_affected, "semi")


def _time_bucket_id(timestamp: Column) -> Column:
    return truncated_ratio(
        unix_micros(floor_time(timestamp, _BUCKET)), to_micros(_BUCKET)
    )
