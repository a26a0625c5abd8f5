"""Replay conditional updates in order, with support for heavily skewed keys.

Whether an update applies depends on all previous updates for its key. To parallelize the work, a
key's history is split into blocks, and each block is reduced to its *effects*: a mapping from each
possible entry state to the resulting state. Effects compose, so a tree reduction merges adjacent
blocks until one remains, and a top-down pass then computes each block's entry state. Most
histories fit in one block and need only a single aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    isnull,
    lit,
    posexplode,
    shiftright,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tallyglass.functions.numbers import null_to_zero, truncated_ratio
from tallyglass.operators.joins import split_by_group_size
from tallyglass.operators.sorting import asc
from tallyglass.operators.windows import with_window_measures, row_number
from tallyglass.scratch import materialize

BLOCK_SIZE = 256


def replay_updates(
    updates: DataFrame,
    key: str,
    order_by: Sequence[str],
    *,
    block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Apply each key's updates in ascending `order_by` order, which must be unique and non-null.

    Each update has `start` (the key's initial state), `guard`, `state` and a non-null `payload`.
    An update is applied, setting the state, if its guard is null or equals the current state.
    Returns one row per key with at least one applied update, containing `start`, the last applied
    `state` and `payload`, and the number of updates `applied`.
    """
    small_groups, large_groups = split_by_group_size(updates, [key], block_size)
    effects = _compute_block_effects(
        small_groups.withColumn("block", lit(0)), key, order_by
    )
    if large_groups is not None:
        block_updates = _assign_blocks(large_groups, key, order_by, block_size)
        effects = effects.unionByName(
            _build_effect_tree(block_updates, key, order_by)[-1]
        )
    return effects.filter(col("applied") > 0).select(
        key, "start", "state", "payload", "applied"
    )


def get_applied_updates(
    updates: DataFrame,
    key: str,
    order_by: Sequence[str],
    *,
    block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return every update that `replay_updates` would apply.

    The result contains the key, `start`, the `order_by` columns, `state` and `payload`.
    """
    small_groups, large_groups = split_by_group_size(updates, [key], block_size)
    blocks = _collect_block_updates(
        small_groups.withColumn("block", lit(0)), key, order_by
    )
    blocks = blocks.withColumn("entry", col("start"))
    if large_groups is not None:
        block_updates = materialize(
            _assign_blocks(large_groups, key, order_by, block_size)
        )
        entry_states = _compute_entry_states(
            _build_effect_tree(block_updates, key, order_by), key
        )
        blocks = blocks.unionByName(
            _collect_block_updates(block_updates, key, order_by).join(
                entry_states, [key, "block"]
            )
        )

    def append_if_applicable(acc: Column, update: Column) -> Column:
        state = coalesce(try_element_at(acc, lit(-1))["state"], "entry")
        is_applicable = update["guard"].isNull() | (update["guard"] == state)
        return when(is_applicable, concat(acc, array(update))).otherwise(acc)

    applied_updates = aggregate(
        "updates", F.slice("updates", 1, 0), append_if_applicable
    )
    return blocks.select(key, "start", inline(applied_updates)).drop("guard")


def _assign_blocks(
    updates: DataFrame, key: str, order_by: Sequence[str], block_size: int
) -> DataFrame:
    numbered = with_window_measures(
        updates, {"number": row_number()}, [*map(asc, order_by)], per=[key]
    )
    return numbered.withColumn("block", truncated_ratio(col("number") - 1, block_size))


def _collect_block_updates(
    updates: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    sorted_updates = sort_array(
        collect_list(struct(*order_by, "guard", "state", "payload"))
    )
    return updates.groupBy(key, "block", "start").agg(sorted_updates.alias("updates"))


def _build_effect_tree(
    block_updates: DataFrame, key: str, order_by: Sequence[str]
) -> list[DataFrame]:
    """Merge block effects pairwise and return every level, from single blocks to full histories."""
    levels = [materialize(_compute_block_effects(block_updates, key, order_by))]
    (last_block,) = levels[0].agg(F.max("block")).first()
    for _ in range(last_block.bit_length()):
        levels.append(materialize(_merge_adjacent_blocks(levels[-1], key)))
    return levels


def _compute_entry_states(levels: list[DataFrame], key: str) -> DataFrame:
    """Compute each block's `entry` state by traversing the effect tree top-down.

    A right child's entry state is the exit state of its left sibling.
    """
    entry_states = levels[-1].select(key, "block", col("start").alias("entry"))
    for effects in reversed(levels[:-1]):
        state_effects = effects.select(
            key, "block", "entry", col("state").alias("on_state")
        )
        default_effects = effects.filter(isnull("entry")).select(
            key, "block", col("state").alias("on_any")
        )
        child_entry_states = array("entry", coalesce("on_state", "on_any", "entry"))
        entry_states = materialize(
            entry_states.withColumn("block", col("block") * 2)
            .join(state_effects, [key, "block", "entry"], "left")
            .join(default_effects, [key, "block"], "left")
            .join(effects, [key, "block"], "semi")
            .select(key, "block", posexplode(child_entry_states).alias("half", "entry"))
            .select(key, (col("block") + col("half")).alias("block"), "entry")
        )
    return entry_states


def _compute_block_effects(
    updates: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return one row per block and relevant `entry` state; null matches any other state."""
    update_array = col("updates")

    def apply_update(acc: Column, update: Column) -> Column:
        is_applicable = update["guard"].isNull() | (update["guard"] == acc["state"])
        return when(
            is_applicable,
            _effect_struct(update["state"], update["payload"], acc["applied"] + 1),
        ).otherwise(acc)

    def replay_block(state: Column, entry: Column) -> Column:
        initial_effect = _effect_struct(
            state, update_array[0]["payload"], lit(0).cast("bigint")
        )
        return struct(
            entry.alias("entry"),
            aggregate(update_array, initial_effect, apply_update).alias("effect"),
        )

    # The first block's entry state is known, so it needs only one effect, stored as the default.
    effects = when(
        col("block") == 0, array(replay_block(col("start"), lit(None)))
    ).otherwise(
        transform(
            array_distinct(update_array["guard"]),
            lambda guard: replay_block(guard, guard),
        )
    )
    return (
        _collect_block_updates(updates, key, order_by)
        .select(key, "block", "start", inline(effects))
        .select(key, "block", "start", "entry", "effect.*")
    )


def _merge_adjacent_blocks(effects: DataFrame, key: str) -> DataFrame:
    """Compose the effects of blocks 2n and 2n + 1 into block n."""
    join_keys = [key, "block"]
    left, right = (
        effects.filter(col("block").bitwiseAND(1) == parity).withColumn(
            "block", shiftright("block", 1)
        )
        for parity in (0, 1)
    )
    effect = struct("state", "payload", "applied")
    state_effects = right.select(
        *join_keys, col("entry").alias("state"), effect.alias("on_state")
    )
    default_effects = right.filter(isnull("entry")).select(
        *join_keys, effect.alias("on_any")
    )
    right_effect = coalesce("on_state", "on_any")
    composed = (
        left.join(state_effects, [*join_keys, "state"], "left")
        .join(default_effects, join_keys, "left")
        .select(
            *join_keys,
            "start",
            "entry",
            coalesce(right_effect["state"], "state").alias("state"),
            coalesce(right_effect["payload"], "payload").alias("payload"),
            (col("applied") + null_to_zero(right_effect["applied"])).alias("applied"),
        )
    )
    # If the left block is a no-op for an entry state, that state reaches the right block unchanged.
    right_only = right.join(left, [*join_keys, "entry"], "anti").join(
        left.filter(isnull("entry")), join_keys, "anti"
    )
    return composed.unionByName(right_only)


def _effect_struct(state: Column, payload: Column, applied_count: Column) -> Column:
    return struct(
        state.alias("state"), payload.alias("payload"), applied_count.alias("applied")
    )
