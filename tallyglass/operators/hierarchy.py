"""Traversal of parent-child hierarchies of any depth using pointer jumping.

In each iteration a node replaces its pointer with that of the node it points to, doubling the
distance covered, so a depth of n takes about log2(n) iterations. Small groups are processed as
arrays in a single row. Larger ones use joins, so that no task has to hold an entire group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_repeat,
    arrays_zip,
    ceil,
    col,
    collect_set,
    element_at,
    inline,
    lit,
    log2,
    size,
    struct,
    transform,
    when,
)

from tallyglass.functions.numbers import null_to_zero
from tallyglass.operators.joins import split_by_group_size
from tallyglass.operators.skew import salted_join
from tallyglass.scratch import materialize

MAX_NODES_PER_ROW = 512

CombineFn = Callable[[Column, Column], Column]


def fold_ancestors(
    nodes: DataFrame,
    group_cols: Sequence[str],
    combine: CombineFn,
    *,
    in_row: int = MAX_NODES_PER_ROW
) -> DataFrame:
    """Fold `value` along the path from the root to each node. Duplicate rows count once.

    `nodes` has the group columns, `node`, `parent`, `value` and any others. A root is a node whose
    parent is null or not in its group. In the result, `value` is folded from the root down with
    `combine(ancestor, descendant)`, which must be associative, and `parent` is the root's parent.
    Nodes whose ancestry contains a cycle are dropped.
    """
    small_df, large_df = split_by_group_size(nodes, group_cols, in_row)
    folded = _fold_ancestors_in_arrays(small_df, group_cols, combine)
    if large_df is None:
        return folded
    return folded.unionByName(
        fold_ancestors_with_joins(large_df.distinct(), group_cols, combine)
    )


def fold_ancestors_with_joins(
    nodes: DataFrame, group_cols: Sequence[str], combine: CombineFn
) -> DataFrame:
    """Compute `fold_ancestors` for distinct nodes, using one join per pointer-jumping iteration."""
    pending = materialize(nodes.withColumn("arrived", lit(False)))
    resolved = pending.limit(0)
    ancestor = col("above")
    updates = {
        "parent": when(ancestor.isNull(), col("parent")).otherwise(ancestor["parent"]),
        "value": when(ancestor.isNull(), col("value")).otherwise(
            combine(ancestor["value"], col("value"))
        ),
        "arrived": ancestor.isNull() | ancestor["arrived"],
    }
    while not pending.isEmpty():
        pointers = pending.unionByName(resolved).select(
            *group_cols, col("node").alias("parent"), struct(*updates).alias("above")
        )
        joined = salted_join(
            pending, pointers, [*group_cols, "parent"], "left", spread_by="node"
        )
        updated = materialize(joined.withColumns(updates).drop("above"))
        # The pending node closest to a root always resolves, so if none does, only cycles remain.
        if updated.filter("arrived").isEmpty():
            break
        resolved = resolved.unionByName(updated.filter("arrived"))
        pending = updated.filter(~col("arrived"))
    return resolved.drop("arrived")


def _fold_ancestors_in_arrays(
    nodes: DataFrame, group_cols: Sequence[str], combine: CombineFn
) -> DataFrame:
    node_cols = [name for name in nodes.columns if name not in group_cols]
    members = col("members")

    def make_pointer(parent_index: Column, parent: Column, value: Column) -> Column:
        return struct(
            parent_index.alias("up"), parent.alias("parent"), value.alias("value")
        )

    def init_pointer(member: Column) -> Column:
        parent_index = null_to_zero(
            array_position(members["node"], member["parent"])
        ).cast("int")
        return make_pointer(parent_index, member["parent"], member["value"])

    def advance_pointers(pointers: Column, _: Column) -> Column:
        def jump(pointer: Column) -> Column:
            ancestor = element_at(pointers, pointer["up"])
            next_pointer = make_pointer(
                ancestor["up"],
                ancestor["parent"],
                combine(ancestor["value"], pointer["value"]),
            )
            return when(pointer["up"] > 0, next_pointer).otherwise(pointer)

        return transform(pointers, jump)

    iterations = array_repeat(lit(0), ceil(log2(size(members))).cast("int"))
    pointers = aggregate(iterations, transform(members, init_pointer), advance_pointers)
    return (
        nodes.groupBy(*group_cols)
        .agg(collect_set(struct(*node_cols)).alias("members"))
        .select(
            *group_cols, inline(arrays_zip(members, pointers)).alias("member", "link")
        )
        .filter(col("link.up") == 0)
        .select(*group_cols, "member.*", "link")
        .withColumns({"parent": col("link.parent"), "value": col("link.value")})
        .drop("link")
    )
