"""Test block-wise replay of conditional updates against a sequential reference implementation."""

import random

import pytest

from tallyglass.operators.transitions import get_applied_updates, replay_updates
from tests.building import collect_by_key, make_df, values

SCHEMA = "key int, turn int, start string, guard string, state string, payload int"


def replay_sequentially(updates: list[tuple]) -> dict:
    final_states = {}
    for key, _, initial_state, guard, state, payload in sorted(
        updates, key=lambda update: update[1]
    ):
        current_state, _, applied_count = final_states.get(
            key, (initial_state, None, 0)
        )
        if guard in (None, current_state):
            final_states[key] = (state, payload, applied_count + 1)
    return final_states


def replay_with_spark(spark, updates: list[tuple], block_size: int) -> dict:
    result_df = replay_updates(
        make_df(spark, SCHEMA, updates), "key", ["turn"], block_size=block_size
    )
    return collect_by_key(result_df, "key", "state", "payload", "applied")


def generate_random_histories(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    updates = []
    for key in range(60):
        states = "ABCDEFGH"[: rng.randint(2, 8)]
        unguarded_probability = rng.choice([0, 0.02, 0.3])
        for seq_num in range(rng.choice([1, 2, 7, 8, 9, 50, 100])):
            guard = None if rng.random() < unguarded_probability else rng.choice(states)
            updates.append((key, seq_num, "A", guard, rng.choice(states), seq_num))
    rng.shuffle(updates)
    return updates


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_replay_matches_sequential_on_random_histories(spark, block_size):
    updates = generate_random_histories(block_size)
    assert replay_with_spark(spark, updates, block_size) == replay_sequentially(updates)


@pytest.mark.parametrize("block_size", [7, 1000])
def test_get_applied_updates_matches_sequential_replay(spark, block_size):
    updates = generate_random_histories(block_size)
    current_states, expected = {}, []
    for key, seq_num, initial_state, guard, state, payload in sorted(
        updates, key=lambda update: update[:2]
    ):
        if guard in (None, current_states.get(key, initial_state)):
            current_states[key] = state
            expected.append((key, initial_state, seq_num, state, payload))
    applied_df = get_applied_updates(
        make_df(spark, SCHEMA, updates), "key", ["turn"], block_size=block_size
    )
    assert sorted(values(applied_df)) == expected


def test_replays_long_history_of_distinct_states(spark):
    updates = [
        (1, seq_num, "0", str(seq_num), str(seq_num + 1), seq_num)
        for seq_num in range(3000)
    ]
    assert replay_with_spark(spark, updates, 256) == {1: ("3000", 2999, 3000)}
