"""In-memory algorithms for a single directed graph already known to fit in one task."""

from collections import defaultdict
from collections.abc import Iterable, Iterator

Edges = Iterable[tuple[int, int]]
AdjacencyList = dict[int, list[int]]


def nearest_sinks(edges: Edges) -> list[tuple[int, int, int | None, int | None]]:
    """Return (node, out-degree, nearest sink, distance) for each node with outgoing edges."""
    successors, predecessors = _build_adjacency_lists(edges)
    # Seed the BFS with the sinks in ascending order so that ties resolve to the smallest sink.
    queue = sorted(predecessors.keys() - successors.keys())
    nearest = {sink: (sink, 0) for sink in queue}
    for node in queue:
        sink, distance = nearest[node]
        for source in predecessors.get(node, ()):
            if source not in nearest:
                nearest[source] = (sink, distance + 1)
                queue.append(source)
    return [
        (node, len(successors[node]), *nearest.get(node, (None, None)))
        for node in successors
    ]


def cyclic_components(edges: Edges) -> list[tuple[list[int], int]]:
    """Return (members, upstream node count) for each multi-node strongly connected component."""
    return [
        (sorted(members), n)
        for members, n in _find_strongly_connected_components(
            *_build_adjacency_lists(edges)
        )
        if members[1:]
    ]


def sinks(edges: Edges) -> list[tuple[int, int, int]]:
    """Return (node, in-degree, upstream node count) for each node with no outgoing edges."""
    successors, predecessors = _build_adjacency_lists(edges)
    components = _find_strongly_connected_components(successors, predecessors)
    return [
        (node, len(predecessors[node]), n)
        for (node, *_), n in components
        if node not in successors
    ]


def _find_strongly_connected_components(
    successors: AdjacencyList, predecessors: AdjacencyList
) -> Iterator[tuple[list[int], int]]:
    """Yield each strongly connected component and the number of other nodes that can reach it.

    Kosaraju's algorithm finds components in topological order, so each can propagate a bitset of
    its upstream nodes to its successors.
    """
    assigned, incoming_bits = set(), defaultdict(int)
    for node in reversed(_dfs_postorder(successors)):
        if node not in assigned:
            members, upstream_bits = _visit_reachable(predecessors, node, assigned), 0
            for member in members:
                upstream_bits |= incoming_bits.pop(member, 0)
            yield members, upstream_bits.bit_count()
            upstream_bits |= (2 ** len(members) - 1) << (len(assigned) - len(members))
            for target in {
                t for member in members for t in successors.get(member, ())
            } - assigned:
                incoming_bits[target] |= upstream_bits


def _build_adjacency_lists(edges: Edges) -> tuple[AdjacencyList, AdjacencyList]:
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for source, target in edges:
        successors[source].append(target)
        predecessors[target].append(source)
    return successors, predecessors


def _visit_reachable(
    neighbours: AdjacencyList, start: int, visited: set[int]
) -> list[int]:
    """Return the nodes reachable from `start` through unvisited nodes, adding them to `visited`."""
    visited.add(start)
    reached = [start]
    for node in reached:
        unvisited = [
            neighbour
            for neighbour in neighbours.get(node, ())
            if neighbour not in visited
        ]
        visited.update(unvisited)
        reached.extend(unvisited)
    return reached


def _dfs_postorder(neighbours: AdjacencyList) -> list[int]:
    """Return the nodes in depth-first postorder."""
    visited, postorder = set(), []
    stack = [(node, False) for node in neighbours]
    while stack:
        node, explored = stack.pop()
        if explored:
            postorder.append(node)
        elif node not in visited:
            visited.add(node)
            stack.append((node, True))
            stack.extend((target, False) for target in neighbours.get(node, ()))
    return postorder
