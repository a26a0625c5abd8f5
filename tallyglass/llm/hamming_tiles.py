"""Exact Hamming radius search over 64-bit fingerprints using tiled comparisons.

Fingerprints are sorted by popcount and split into tiles. Pairs of tiles are compared using XOR and
popcount, skipping pairs whose popcount ranges are more than the radius apart.

This alone is quadratic, so large inputs are first sharded without losing any matches. By the
pigeonhole principle, if the bits are split into `radius + k` blocks, two fingerprints within the
radius agree on at least `k` whole blocks. The input is sharded once per combination of `k` blocks,
using just enough of their bits to keep the shards small.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, collect_list, explode, expr, struct

from tallyglass.functions.constants import typed_literal
from tallyglass.operators.sorting import asc
from tallyglass.operators.windows import with_window_measures, row_number
from tallyglass.scratch import materialize

# Rows of the XOR matrix computed at a time, chosen to fit in the CPU cache.
_STRIP_SIZE = 64


@dataclass(frozen=True)
class TilingConfig:
    """Maximum fingerprints per tile and mean fingerprints per shard. Neither affects matching."""

    tile: int = 2048
    shard: int = 16_384


def find_spanning_edges(
    fingerprints_df: DataFrame, radius: int, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return `source`/`target` edges with the same connected components as all pairs in `radius`.

    `fingerprints_df` must contain distinct `fingerprint` values. Each tile pair emits fewer edges
    than it has fingerprints, no matter how many of them match.
    """
    tiles_df = materialize(
        _build_tiles(
            fingerprints_df,
            compute_shard_masks(fingerprints_df.count(), radius, tiling.shard),
            tiling,
        )
    )
    pairs_df = find_candidate_tile_pairs(tiles_df, radius)
    for side in ("lighter", "heavier"):
        members_df = tiles_df.select("shard", col("tile").alias(side), "members")
        pairs_df = pairs_df.join(
            members_df.withColumnRenamed("members", f"{side}_members"), ["shard", side]
        )
    edges_df = pairs_df.select("lighter_members", "heavier_members").mapInArrow(
        partial(_compare_tile_pairs, radius=radius), "source bigint, target bigint"
    )
    return edges_df.distinct()


def compute_shard_masks(
    num_fingerprints: int, radius: int, shard_size: int
) -> list[int]:
    """Return signed bitmasks such that any two fingerprints within `radius` match under one."""
    required_bits = (max(num_fingerprints - 1, 0) // shard_size).bit_length()
    feasible_block_counts = (
        k for k in range(1, 65 - radius) if k * (64 // (radius + k)) >= required_bits
    )
    blocks_per_mask = next(feasible_block_counts, 0)
    if not required_bits or not blocks_per_mask:
        return [0]
    block_bits = -(-required_bits // blocks_per_mask)
    block_masks = [
        (2**block_bits - 1) << (block * block_bits)
        for block in range(radius + blocks_per_mask)
    ]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(block_masks, blocks_per_mask)
    ]


def find_candidate_tile_pairs(tiles_df: DataFrame, radius: int) -> DataFrame:
    """Return each shard's (`lighter`, `heavier`) tile pairs with popcounts within `radius`."""
    low_popcount_df = tiles_df.select(
        "shard", col("tile").alias("lighter"), "most_ones"
    )
    high_popcount_df = tiles_df.select(
        "shard", col("tile").alias("heavier"), "fewest_ones"
    )
    return (
        low_popcount_df.join(high_popcount_df, "shard")
        .filter(col("lighter") <= col("heavier"))
        .filter(col("fewest_ones") - col("most_ones") <= radius)
        .select("shard", "lighter", "heavier")
    )


def _build_tiles(
    fingerprints_df: DataFrame, masks: list[int], tiling: TilingConfig
) -> DataFrame:
    exploded_df = fingerprints_df.withColumn(
        "mask", explode(typed_literal(masks, "array<bigint>"))
    )
    masked_bits = col("fingerprint").bitwiseAND(col("mask")).alias("bits")
    sharded_df = exploded_df.select(
        struct("mask", masked_bits).alias("shard"),
        bit_count("fingerprint").alias("ones"),
        "fingerprint",
    )
    sort_keys = [asc("ones"), asc("fingerprint")]
    return (
        with_window_measures(
            sharded_df, {"place": row_number()}, sort_keys, per=["shard"]
        )
        .groupBy("shard", expr(f"(place - 1) div {tiling.tile}").alias("tile"))
        .agg(
            F.min("ones").alias("fewest_ones"),
            F.max("ones").alias("most_ones"),
            collect_list("fingerprint").alias("members"),
        )
    )


def _compare_tile_pairs(batches, radius: int):
    for batch in batches:
        for left_tile, right_tile in zip(*batch.columns):
            left, right = (
                tile.values.to_numpy().view(np.uint64)
                for tile in (left_tile, right_tile)
            )
            sources, targets = _reduce_to_star_edges(
                *_find_pairs_within_radius(left, right, radius)
            )
            if len(sources):
                edges = {
                    "source": sources.view(np.int64),
                    "target": targets.view(np.int64),
                }
                yield pa.record_batch(edges)


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    flat_indices = []
    for start in range(0, len(left), _STRIP_SIZE):
        distances = np.bitwise_count(left[start : start + _STRIP_SIZE, None] ^ right)
        flat_indices.append(np.flatnonzero(distances <= radius) + start * len(right))
    left_indices, right_indices = np.divmod(np.concatenate(flat_indices), len(right))
    return left[left_indices], right[right_indices]


def _reduce_to_star_edges(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the edges with one from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([sources, targets]), return_inverse=True)
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]
