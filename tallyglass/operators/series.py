"""Time-series operators: selection, alignment to a common time grid and counter rates.

A series is identified by its instance, metric and label set. Null and NaN values are ignored, and
duplicate timestamps within a series resolve to the maximum value.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    isnan,
    isnotnull,
    lag,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    try_element_at,
    unix_micros,
    when,
)

from tallyglass.functions.labels import sorted_label_entries, format_labels
from tallyglass.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    ceil_time,
    floor_time,
    instant,
    to_micros,
    micros_between,
    shift_time,
)

SERIES_KEY = ("instance", "metric", "labels")
STEP = 30 * SECOND
LOOKBACK = 5 * MINUTE
RATE_WINDOW = MINUTE

_STEPS_PER_BLOCK = 8


@dataclass(frozen=True)
class TimeRange:
    """The inclusive range [end - span, end], with steps aligned to multiples of `step`."""

    end: datetime
    span: timedelta = HOUR
    step: timedelta = STEP

    @property
    def start(self) -> datetime:
        """The inclusive start of the range."""
        return self.end - self.span

    def covers(self, time_col: str, *, lead: timedelta = timedelta()) -> Column:
        """Check whether a timestamp is within the range, or at most `lead` before it."""
        return col(time_col).between(instant(self.start - lead), instant(self.end))


def has_value() -> Column:
    """Check that a sample's value is neither null nor NaN."""
    return isnotnull("value") & ~isnan("value")


def select_series(
    samples: DataFrame,
    metrics: Collection[str] | None = None,
    label_filters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the matching series' valid samples as *points*, with labels as a sorted array."""
    predicate = has_value()
    if metrics is not None:
        predicate &= col("metric").isin(*metrics)
    for name, value in (label_filters or {}).items():
        predicate &= try_element_at("labels", lit(name)) == value
    return samples.filter(predicate).withColumn(
        "labels", sorted_label_entries("labels")
    )


def deduplicate_points(
    points: DataFrame, *, sorted_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the maximum value for each series and timestamp.

    To also sort within partitions, pass the sort columns in `sorted_by`. They must be determined by
    the series and timestamp. A single sort then handles both ordering and deduplication, with no
    hash aggregation.
    """
    if not sorted_by:
        return points.groupBy(*SERIES_KEY, "ts").agg(F.max("value").alias("value"))
    point_window = Window.partitionBy(*dict.fromkeys([*sorted_by, *SERIES_KEY, "ts"]))
    row_number = F.row_number().over(point_window.orderBy(desc("value")))
    return (
        points.withColumn("_place", row_number)
        .filter(col("_place") == 1)
        .drop("_place")
    )


def latest_point() -> Column:
    """Aggregate to a struct of the latest `ts` and the maximum `value` at that timestamp."""
    return F.max(struct("ts", "value"))


def format_label_column(df: DataFrame) -> DataFrame:
    """Format the `labels` column for display."""
    return df.withColumn("labels", format_labels("labels"))


def align_to_steps(
    points: DataFrame, time_range: TimeRange, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return each series' `value` and `sample_ts` at each `step_ts`.

    Each step takes the latest point at or before it that is less than `lookback` old. Points are
    downsampled to one per step before the shuffle, so a shuffled series is never longer than the
    time grid.
    """
    first_step = ceil_time(greatest("ts", instant(time_range.start)), time_range.step)
    downsampled = (
        points.filter(time_range.covers("ts", lead=lookback))
        .groupBy(*SERIES_KEY, unix_micros(first_step).alias("first"))
        .agg(latest_point().alias("point"))
    )
    superseded_at = F.lead("first").over(
        Window.partitionBy(*SERIES_KEY).orderBy("first")
    )
    stale_at = unix_micros("point.ts") + to_micros(lookback)
    valid_until = least(
        superseded_at - 1, stale_at - 1, unix_micros(instant(time_range.end))
    )
    return (
        downsampled.withColumn("last", valid_until)
        .withColumn("step", _explode_steps(col("first"), col("last"), time_range.step))
        .select(
            *SERIES_KEY,
            timestamp_micros("step").alias("step_ts"),
            col("point.ts").alias("sample_ts"),
            "point.value",
        )
    )


def rate_step_bounds(window: timedelta, step: timedelta) -> tuple[Column, Column]:
    """Return the first and last step whose rate window includes a point's `ts`."""
    return shift_time(floor_time("ts", step), step), floor_time(
        shift_time("ts", window), step
    )


def compute_rates(
    points: DataFrame, window: timedelta = RATE_WINDOW, step: timedelta = STEP
) -> DataFrame:
    """Compute each counter's per-second `rate` and `sample_count` at each `step_ts`.

    A rate needs at least two points in [step - window, step). It is the sum of the increases
    between consecutive points, divided by the time from the first point to the last. A decrease is
    treated as a counter reset and contributes the new value.

    Each series is partitioned into blocks of a few steps, so a long or dense series is distributed
    across many tasks, and only points near a block boundary are shuffled twice.
    """
    block_duration = step * _STEPS_PER_BLOCK
    first_step, last_step = rate_step_bounds(window, step)
    block_bounds = (
        unix_micros(floor_time(step_ts, block_duration))
        for step_ts in (first_step, last_step)
    )
    block_window = Window.partitionBy(*SERIES_KEY, "block").orderBy("ts")
    value = col("value")
    prev_value = lag("value").over(block_window)
    increases = (
        deduplicate_points(points)
        .withColumn("block", _explode_steps(*block_bounds, block_duration))
        .withColumns(
            {
                "rise": when(value < prev_value, value).otherwise(value - prev_value),
                "since": lag(unix_micros("ts")).over(block_window),
            }
        )
    )
    steps_in_block = _explode_steps(
        greatest(unix_micros(first_step), "block"),
        least(unix_micros(last_step), col("block") + to_micros(block_duration - step)),
        step,
    )
    increase_in_window = when(
        col("since") >= col("step") - to_micros(window), col("rise")
    )
    elapsed_seconds = micros_between(F.min("ts"), F.max("ts")) / to_micros(SECOND)
    return (
        increases.withColumn("step", steps_in_block)
        .groupBy(*SERIES_KEY, "block", "step")
        .agg(
            try_divide(F.sum(increase_in_window), elapsed_seconds).alias("rate"),
            count("*").cast("int").alias("sample_count"),
        )
        .filter(col("sample_count") >= 2)
        .select(
            *SERIES_KEY,
            timestamp_micros("step").alias("step_ts"),
            "rate",
            "sample_count",
        )
    )


def _explode_steps(first: Column, last: Column, step: timedelta) -> Column:
    """Generate one row per step from `first` to `last` inclusive, in epoch microseconds."""
    step_micros = lit(to_micros(step)).cast("bigint")
    return explode(when(first <= last, sequence(first, last, step_micros)))
