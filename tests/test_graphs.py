"""Compare in-task and join-based graph and hierarchy traversals with brute-force results."""

import random
from time import process_time

import pytest
from pyspark.sql.functions import concat_ws

from tallyglass.operators import graph_joins, graph_search, graphs, hierarchy
from tests.building import make_df, values

IN_TASKS, BY_JOINS = 10**6, 12


def build_example_graphs() -> dict[str, set[tuple[int, int]]]:
    rng = random.Random(0)
    examples = {
        "long chain": {(node + 1, node) for node in range(150)},
        "long cycle with a tail": {(node, (node + 1) % 90) for node in range(-20, 90)},
        "tie between sinks": {(1, 2), (1, 3), (2, 9), (3, 8)},
        "cycles that share a node": {(1, 2), (2, 1), (2, 3), (3, 2), (4, 3)},
        "cycle behind a cycle": {
            (1, 2),
            (2, 1),
            (2, 3),
            (3, 4),
            (4, 5),
            (5, 4),
            (5, 6),
            (0, 1),
        },
    }
    for index in range(25):
        nodes = rng.sample(range(1000), rng.randint(4, 25))
        edge_count = int(len(nodes) * rng.uniform(0.8, 1.8))
        examples[f"random {index}"] = {
            tuple(rng.sample(nodes, 2)) for _ in range(edge_count)
        }
    return examples


GRAPHS = build_example_graphs()


def compute_shortest_distances(edges: set) -> dict[int, dict[int, int]]:
    """Map each node with outgoing edges to its shortest distance to every reachable node."""
    distances = {source: {source: 0} for source, _ in edges}
    for visited in distances.values():
        while frontier := {
            t: visited[s] + 1 for s, t in edges if s in visited and t not in visited
        }:
            visited.update(frontier)
    return distances


@pytest.fixture(scope="module")
def edges(spark):
    rows = [(name, *edge) for name, graph in GRAPHS.items() for edge in graph]
    return make_df(
        spark, "graph string, source bigint, target bigint", rows * 2 + rows[:5]
    )


@pytest.mark.parametrize("limit", [IN_TASKS, BY_JOINS])
def test_nearest_sinks(edges, limit):
    expected = []
    for name, graph in GRAPHS.items():
        distances = compute_shortest_distances(graph)
        for node, reachable in distances.items():
            sinks = [
                (distance, sink)
                for sink, distance in reachable.items()
                if sink not in distances
            ]
            distance, sink = min(sinks, default=(None, None))
            expected.append(
                (name, node, sum(s == node for s, _ in graph), sink, distance)
            )
    assert sorted(
        values(graphs.nearest_sinks(edges, ["graph"], in_task=limit))
    ) == sorted(expected)


@pytest.mark.parametrize("limit", [IN_TASKS, BY_JOINS])
def test_sinks(edges, limit):
    expected = []
    for name, graph in GRAPHS.items():
        distances = compute_shortest_distances(graph)
        for sink in {target for _, target in graph} - distances.keys():
            upstream_count = sum(sink in reachable for reachable in distances.values())
            expected.append(
                (name, sink, sum(target == sink for _, target in graph), upstream_count)
            )
    assert sorted(values(graphs.sinks(edges, ["graph"], in_task=limit))) == sorted(
        expected
    )


def test_deep_traversal_retains_every_frontier(spark):
    edge_rows = [(node, node - step) for node in range(2, 22) for step in (1, 2)]
    edges = make_df(spark, "source bigint, target bigint", edge_rows)
    assert sorted(values(graph_joins.sinks(edges, []))) == [(0, 1, 20), (1, 2, 20)]


def test_long_deadlock_chain_avoids_quadratic_traversal():
    cycle_starts = range(0, 32_000, 2)
    edges = [
        edge for n in cycle_starts for edge in ((n, n + 1), (n + 1, n), (n + 1, n + 2))
    ]
    start_time = process_time()
    assert sorted(graph_search.cyclic_components(edges)) == [
        ([n, n + 1], n) for n in cycle_starts
    ]
    assert process_time() - start_time < 10


@pytest.mark.parametrize("limit", [IN_TASKS, BY_JOINS])
def test_cyclic_components(edges, limit):
    expected = []
    for name, graph in GRAPHS.items():
        distances = compute_shortest_distances(graph)
        for node, reachable in distances.items():
            upstream_nodes = {other for other in distances if node in distances[other]}
            members = sorted(upstream_nodes & reachable.keys())
            if len(members) > 1 and node == members[0]:
                expected.append((name, members, len(upstream_nodes) - len(members)))
    components_df = graphs.cyclic_components(edges, ["graph"], in_task=limit)
    assert sorted(values(components_df)) == sorted(expected)


@pytest.mark.parametrize("limit", [IN_TASKS, BY_JOINS])
def test_fold_ancestors_aggregates_paths_and_excludes_cycles(spark, limit):
    rng = random.Random(0)
    forests = {
        size: {node: node - 1 for node in range(size)} for size in (1, 2, 8, 9, 129)
    }
    for tree_id in range(200, 230):
        size = rng.randint(1, 30)
        forests[tree_id] = {
            node: rng.choice([None, -1, *range(size)]) for node in range(size)
        }

    expected = []
    for tree, parents in forests.items():
        for node in parents:
            path = [node]
            while parents[path[0]] in parents and len(path) <= len(parents):
                path.insert(0, parents[path[0]])
            if len(path) <= len(parents):
                expected.append(
                    (tree, node, parents[path[0]], "/".join(map(str, path)))
                )

    rows = [
        (tree, n, parent, str(n))
        for tree, parents in forests.items()
        for n, parent in parents.items()
    ]
    nodes = make_df(
        spark, "tree int, node int, parent int, value string", rows + rows[::5]
    )
    paths_df = hierarchy.fold_ancestors(
        nodes, ["tree"], lambda a, b: concat_ws("/", a, b), in_row=limit
    )
    assert sorted(values(paths_df, "tree", "node", "parent", "value")) == sorted(
        expected
    )
