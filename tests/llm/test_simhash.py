from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tallyglass.llm import hamming_tiles, jobs
from tallyglass.llm.documents import SCHEMA
from tallyglass.llm.hamming_tiles import (
    TilingConfig,
    compute_shard_masks,
    find_spanning_edges,
)
from tallyglass.llm.simhash import drop_near_duplicates
from tests.building import make_arrow_table, write_exports, make_df, values
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    make_shingles,
    sort_rows,
)


def reference_simhash(text: str | None) -> int:
    hashes = np.array(
        [xxh64_intdigest(s.encode(), 42) for s in make_shingles(text, 3)], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def find_pairs_within_radius(fingerprints, radius: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def generate_edit_chain(seed: int, steps: int) -> list[str]:
    """Return a list of texts, each differing from the previous one by a single word."""
    words = generate_text(seed, 500).split()
    texts = []
    for step in range(steps):
        words[step * 7] = f"changed{step}"
        texts.append(" ".join(words))
    return texts


def test_fingerprints_and_components_match_brute_force(spark, tmp_path):
    texts = [
        *generate_edit_chain(1, 60),
        *generate_edit_chain(2, 20),
        "a b",
        "A\tB",
        "a b c d",
        *["hot copy"] * 100,
    ]
    rows = [
        *zip(Random(0).sample(range(800), len(texts)), texts),
        *make_edge_case_rows(),
    ]
    fingerprints = [reference_simhash(text) for _, text, *_ in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_radius(set(fingerprints), 3)
    )
    assert any((a ^ b).bit_count() > 6 for a in fingerprints for b in components[a])

    def get_component_id(fingerprint: int) -> int | None:
        ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in components[fingerprint]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    components_df = jobs.near_duplicate_components(
        spark, write_exports(tmp_path, documents=make_arrow_table(SCHEMA, rows))
    )
    assert sort_rows(
        values(components_df, "doc_id", "fingerprint", "component_id")
    ) == sort_rows(
        (row[0], f"{fingerprint:016x}", get_component_id(fingerprint))
        for row, fingerprint in zip(rows, fingerprints)
    )


@pytest.mark.parametrize(
    ("radius", "tiling"),
    [
        (3, TilingConfig()),
        (3, TilingConfig(tile=70)),
        (3, TilingConfig(9, 40)),
        (5, TilingConfig(50, 1)),
    ],
)
def test_spanning_edges_preserve_components_for_any_tiling(spark, radius, tiling):
    rng = Random(1)
    unsigned = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(600):
        flipped_bits = rng.sample(
            range(rng.choice((12, 64))), rng.randint(radius - 1, radius + 1)
        )
        unsigned.append(rng.choice(unsigned) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = {(value + 2**63) % 2**64 - 2**63 for value in unsigned}
    edges_df = find_spanning_edges(
        make_df(spark, "fingerprint bigint", zip(fingerprints)), radius, tiling
    )
    assert find_connected_components(
        fingerprints, values(edges_df)
    ) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_dense_cluster_yields_spanning_tree_instead_of_all_pairs(spark):
    cluster = [sum(1 << bit for bit in bits) for bits in combinations(range(40), 2)]
    edges_df = find_spanning_edges(
        make_df(spark, "fingerprint bigint", zip(cluster)), 3
    )
    assert edges_df.count() == len(cluster) - 1


def test_prunes_tile_pairs_whose_popcount_gap_exceeds_radius(spark):
    schema = "shard int, tile int, fewest_ones int, most_ones int"
    tiles_df = make_df(
        spark, schema, [(0, 0, 10, 20), (0, 1, 23, 24), (0, 2, 24, 30), (0, 3, 34, 50)]
    )
    pairs = values(
        hamming_tiles.find_candidate_tile_pairs(tiles_df, 3), "lighter", "heavier"
    )
    assert sorted(pairs) == [(0, 0), (0, 1), (1, 1), (1, 2), (2, 2), (3, 3)]


@given(st.integers(0, 45), st.sets(st.integers(0, 63), max_size=6))
def test_fingerprints_within_radius_share_a_shard_at_any_corpus_size(
    log2_size, differing_bits
):
    masks = compute_shard_masks(2**log2_size, len(differing_bits), 16_384)
    assert any(mask & sum(1 << bit for bit in differing_bits) == 0 for mask in masks)
    assert all((mask % 2**64).bit_count() >= log2_size - 14 for mask in masks)


def test_keeps_one_complete_row_per_component(spark):
    long_text = generate_text(1, 20_000)
    rows = [
        *make_edge_case_rows(100),
        (2, long_text + " more", None, "a", 2),
        (1, long_text, None, "b", 1),
    ]
    docs = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = {
        row for row in rows if row[0] not in (2, 901, 902) and row[:2] != (None, None)
    }
    assert sort_rows(values(deduped_df, *docs.columns[:5])) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
