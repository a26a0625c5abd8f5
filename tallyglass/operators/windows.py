"""Skew-tolerant window functions for groups of any size, up to an entire table.

Spark processes each window partition in a single task. This module uses a small sample to detect
hot groups that would overload a task, and range-partitions them into *slices* that are contiguous
in the window order. Each slice is a regular window partition. Values that depend on other slices,
such as the number of preceding rows, come from a summary with one row per slice. If there are no
hot groups, the plan is a standard window.

Sampling only affects how the work is distributed. The result is the same for any range bounds.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    max_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyglass.functions import ColumnOrName
from tallyglass.functions.constants import typed_literal
from tallyglass.functions.numbers import null_to_zero
from tallyglass.operators import skew
from tallyglass.operators.sorting import SortOrder, asc, to_sort_columns
from tallyglass.scratch import materialize

_GROUP_COL = "_group"
_POSITION_COL = "_place"
_SLICE_COL = "_slice"


class WindowFrames:
    """Window specs for a given partitioning and sort order."""

    def __init__(self, partition_by: Sequence[str], order_by: SortOrder):
        window = Window.partitionBy(*partition_by)
        self.ordered = window.orderBy(*to_sort_columns(order_by))
        self.before = self.ordered.rowsBetween(Window.unboundedPreceding, -1)
        self.so_far = self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        self.whole = self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        self.so_far_with_ties = window.orderBy(order_by[0].column())


@dataclass(frozen=True)
class WindowMeasure:
    """A window function evaluated in three phases.

    `summary` aggregates a slice to a single value. `carry` uses a group's slice summaries to
    compute the value each slice needs from the others. `finish` combines that value with the
    slice's own rows. The carried value is null for groups that were not split.
    """

    summary: Column
    carry: Callable[[Column, WindowFrames], Column]
    finish: Callable[[Column, WindowFrames], Column]


def row_number() -> WindowMeasure:
    """Return the 1-based row number."""
    return WindowMeasure(
        count("*"),
        lambda row_count, slice_frames: F.sum(row_count).over(slice_frames.before),
        lambda offset, row_frames: null_to_zero(offset)
        + F.row_number().over(row_frames.ordered).cast("bigint"),
    )


def reverse_row_number() -> WindowMeasure:
    """Return the 1-based row number in reverse sort order."""
    return WindowMeasure(
        count("*"),
        lambda row_count, slice_frames: F.sum(row_count).over(slice_frames.whole)
        - F.sum(row_count).over(slice_frames.so_far),
        lambda offset, row_frames: (
            null_to_zero(offset)
            + count("*").over(row_frames.whole)
            - F.row_number().over(row_frames.ordered)
            + 1
        ),
    )


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Return the cumulative sum through the current row; null until the first non-null value."""

    def finish(offset: Column, row_frames: WindowFrames) -> Column:
        local_sum = F.sum(value).over(row_frames.so_far)
        return coalesce(offset + local_sum, offset, local_sum)

    return WindowMeasure(
        F.sum(value),
        lambda total, slice_frames: F.sum(total).over(slice_frames.before),
        finish,
    )


def running_sum_with_ties(value: ColumnOrName) -> WindowMeasure:
    """Return the cumulative sum including ties on the first sort key, or 0 if the sum is null."""
    return WindowMeasure(
        null_to_zero(F.sum(value)),
        lambda total, slice_frames: F.sum(total).over(slice_frames.so_far_with_ties)
        - total,
        lambda offset, row_frames: null_to_zero(offset)
        + null_to_zero(F.sum(value).over(row_frames.so_far_with_ties)),
    )


def group_sum(value: ColumnOrName) -> WindowMeasure:
    """Return the sum over the entire group."""
    return WindowMeasure(
        F.sum(value),
        lambda total, slice_frames: F.sum(total).over(slice_frames.whole),
        lambda total, row_frames: coalesce(total, F.sum(value).over(row_frames.whole)),
    )


def group_min(value: ColumnOrName) -> WindowMeasure:
    """Return the minimum over the entire group."""
    return WindowMeasure(
        F.min(value),
        lambda minimum, slice_frames: F.min(minimum).over(slice_frames.whole),
        lambda minimum, row_frames: coalesce(
            minimum, F.min(value).over(row_frames.whole)
        ),
    )


def lag(value: ColumnOrName) -> WindowMeasure:
    """Return the previous row's value, or null for the first row."""

    def finish(carried_value: Column, row_frames: WindowFrames) -> Column:
        is_first = F.row_number().over(row_frames.ordered) == 1
        return when(is_first, carried_value).otherwise(
            F.lag(value).over(row_frames.ordered)
        )

    last_value = max_by(value, _POSITION_COL)
    return WindowMeasure(
        last_value,
        lambda last, slice_frames: F.lag(last).over(slice_frames.ordered),
        finish,
    )


def with_window_measures(
    df: DataFrame,
    measures: Mapping[str, WindowMeasure],
    order_by: SortOrder,
    *,
    per: Sequence[str] = (),
    spread_like: DataFrame | None = None,
    compute_once: bool = False,
) -> DataFrame:
    """Add a column for each measure, partitioned by `per` or computed over all rows.

    `order_by` must be unique within each group. Sampling triggers one small Spark job. If `df` is
    expensive to compute, pass a cheaper DataFrame with similarly distributed group and sort
    columns as `spread_like`. If any group is hot, `df` is read twice; set `compute_once` to
    materialize it first in that case.
    """
    bounds = _compute_range_bounds(
        df if spread_like is None else spread_like, per, order_by
    )
    if not bounds:
        row_frames = WindowFrames(per, order_by)
        return df.withColumns(
            {n: m.finish(lit(None), row_frames) for n, m in measures.items()}
        )

    if compute_once:
        df = materialize(df)
    hot_groups = sorted({bound["run"][_GROUP_COL] for bound in bounds})
    is_hot = expr(f"{_GROUP_COL} IN ({', '.join(map(str, hot_groups))})")
    hashed = df.withColumn(_GROUP_COL, _partition_hash(per))
    sliced = _with_range_id(
        hashed.withColumn(_POSITION_COL, when(is_hot, _sort_key(df, order_by))), bounds
    )
    slice_key = [*per, _SLICE_COL]
    first_sort_key = order_by[0]
    summaries = (
        sliced.filter(is_hot)
        .groupBy(*slice_key)
        .agg(
            F.min(first_sort_key.name).alias(first_sort_key.name),
            *(measure.summary.alias(name) for name, measure in measures.items()),
        )
    )
    slice_frames = WindowFrames(per, [first_sort_key, asc(_SLICE_COL)])
    carried_values = summaries.select(
        struct(*slice_key).alias("_of"),
        struct(
            *(m.carry(col(n), slice_frames).alias(n) for n, m in measures.items())
        ).alias("_in"),
    )
    join_condition = [col(name).eqNullSafe(col("_of")[name]) for name in slice_key]
    row_frames = WindowFrames(slice_key, order_by)
    return (
        sliced.join(broadcast(carried_values), join_condition, "left")
        .withColumns(
            {n: m.finish(col("_in")[n], row_frames) for n, m in measures.items()}
        )
        .drop(_GROUP_COL, _POSITION_COL, _SLICE_COL, "_of", "_in")
    )


def _partition_hash(per: Sequence[str]) -> Column:
    return xxhash64(*per) if per else lit(0)


def _sort_key(df: DataFrame, order_by: SortOrder) -> Column:
    """Build a struct that sorts rows by group and then by `order_by`.

    The `run` field holds the group and the first sort key. Data rows have `edge` 0, so a bound
    with `edge` -1 or 1 sorts immediately before or after an entire run of ties.
    """
    first_key, *remaining_keys = (
        key.comparable(col(key.name), df.schema[key.name].dataType) for key in order_by
    )
    return struct(
        struct(_GROUP_COL, *first_key).alias("run"),
        lit(0).alias("edge"),
        *chain(*remaining_keys),
    )


def _compute_range_bounds(
    df: DataFrame, per: Sequence[str], order_by: SortOrder
) -> list[dict]:
    """Return the range bounds used to split hot groups, in ascending order.

    Each slice either contains complete runs of ties or falls within a single run.
    """
    keys = df.select(
        _partition_hash(per).alias(_GROUP_COL), *(key.name for key in order_by)
    )
    positions = skew.sample_for_skew(keys).select(
        _sort_key(keys, order_by).alias(_POSITION_COL)
    )
    positions_json = (
        positions.orderBy(_POSITION_COL)
        .limit(skew.MAX_SAMPLE_ROWS)
        .select(to_json(_POSITION_COL))
    )
    samples = [json.loads(text) for (text,) in positions_json.collect()]

    group_counts = Counter(sample["run"][_GROUP_COL] for sample in samples)
    hot_samples = [
        sample
        for sample in samples
        if not per or skew.is_hot_key(group_counts[sample["run"][_GROUP_COL]])
    ]
    bounds = []
    for run, (_, *inner_bounds) in groupby(
        hot_samples[:: skew.SAMPLE_ROWS_PER_SLICE], itemgetter("run")
    ):
        bounds.append({"run": run, "edge": -1})
        if inner_bounds:
            bounds += [*inner_bounds, {"run": run, "edge": 1}]
    return bounds


def _with_range_id(df: DataFrame, bounds: list[dict]) -> DataFrame:
    """Add each row's slice ID: the number of bounds that sort before its position.

    The bounds form a binary search tree with one projection per level, which Spark compiles.
    """
    level_type = f"array<{df.schema[_POSITION_COL].dataType.simpleString()}>"
    node = col("_node")
    result = df.withColumn("_node", lit(0))
    for height in reversed(range(len(bounds).bit_length())):
        level_bounds = typed_literal(
            bounds[2**height - 1 :: 2 ** (height + 1)], level_type
        )
        branch = when(get(level_bounds, node) < col(_POSITION_COL), 1).otherwise(0)
        result = result.withColumn("_node", node * 2 + branch)
    # The optimizer expands join keys through plain projections, which takes exponential time here.
    # The generator (explode) acts as an optimization barrier.
    return result.withColumn(_SLICE_COL, explode(array(node))).drop("_node")
