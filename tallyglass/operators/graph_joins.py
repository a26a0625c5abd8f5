"""Iterative join implementations of the `graphs` algorithms, for graphs too large for one task.

Long chains are the usual cause of high iteration counts, so chains of nodes with out-degree 1 are
first contracted by pointer jumping, and only the branching nodes are traversed one hop at a time.
Every loop runs until convergence and materializes intermediate results to shared storage; a
traversal writes only its frontier.
"""

from collections.abc import Callable, Sequence
from itertools import count
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyglass.functions.numbers import null_to_zero
from tallyglass.operators.hierarchy import fold_ancestors_with_joins
from tallyglass.operators.joins import union_all
from tallyglass.operators.skew import salted_join
from tallyglass.scratch import materialize

GroupColumns = Sequence[str]

_FRONTIERS_PER_MERGE = 8


def label_connected_components(edges: DataFrame, group_cols: GroupColumns) -> DataFrame:
    """Label each edge with its weakly connected component (`piece`), identified by a member node.

    A node that finds a smaller label on a neighbour also sends it to its current representative,
    so that all nodes sharing that representative are updated together.
    """
    undirected_edges = edges.unionByName(_reverse_edges(edges))

    def propose_labels(state: DataFrame) -> DataFrame:
        label_edges = _labels_as_edges(state, group_cols)
        target_labels = state.withColumnRenamed("node", "target")
        return (
            salted_join(
                undirected_edges.unionByName(label_edges),
                target_labels,
                [*group_cols, "target"],
                spread_by="source",
            )
            .join(
                label_edges.withColumnRenamed("target", "label"),
                [*group_cols, "source"],
            )
            .select(
                *group_cols, explode(array("source", "label")).alias("node"), "best"
            )
        )

    labels = _relax_until_converged(
        _initial_labels(edges, group_cols), group_cols, propose_labels
    )
    components = _labels_as_edges(labels, group_cols).withColumnRenamed(
        "target", "piece"
    )
    return materialize(edges.join(components, [*group_cols, "source"]))


def nearest_sinks(edges: DataFrame, group_cols: GroupColumns) -> DataFrame:
    """See `graphs.nearest_sinks`. The edges must be distinct."""
    chain_exits, contracted_edges = _contract_chains(edges, group_cols)

    def make_route(distance: Column, sink: Column) -> Column:
        return struct(
            distance.cast("bigint").alias("distance"), sink.alias("sink")
        ).alias("best")

    def select_shortest(routes: DataFrame) -> DataFrame:
        return routes.groupBy(*group_cols, "node").agg(F.min("best").alias("best"))

    def advance_frontier(frontier: DataFrame, visited: DataFrame) -> DataFrame:
        candidates = _get_incoming_edges(frontier, contracted_edges, group_cols).select(
            *group_cols,
            col("source").alias("node"),
            make_route(col("best.distance") + col("hops"), col("best.sink")),
        )
        same_node = [
            col(f"offer.{name}") == col(f"known.{name}")
            for name in (*group_cols, "node")
        ]
        not_improved = [*same_node, col("known.best") <= col("offer.best")]
        return (
            select_shortest(candidates)
            .alias("offer")
            .join(visited.alias("known"), not_improved, "anti")
        )

    initial_frontier = _find_sink_nodes(edges, group_cols).select(
        *group_cols, "node", make_route(lit(0), col("node"))
    )
    routes = select_shortest(_expand_frontiers(initial_frontier, advance_frontier))
    return (
        edges.groupBy(*group_cols, col("source").alias("node"))
        .agg(F.count("*").alias("degree"))
        .join(chain_exits, [*group_cols, "node"], "left")
        .withColumn("exit", coalesce("exit", "node"))
        .join(routes.withColumnRenamed("node", "exit"), [*group_cols, "exit"], "left")
        .select(
            *group_cols,
            "node",
            "degree",
            "best.sink",
            (col("best.distance") + null_to_zero("hops")).alias("distance"),
        )
    )


def sinks(edges: DataFrame, group_cols: GroupColumns) -> DataFrame:
    """See `graphs.sinks`. The edges must be distinct."""
    sink_nodes = materialize(
        _find_sink_nodes(edges, group_cols).withColumn("component", col("node"))
    )
    upstream_counts = _count_upstream(edges, sink_nodes.drop("degree"), group_cols)
    return sink_nodes.join(upstream_counts, [*group_cols, "component"]).select(
        *group_cols, "node", "degree", (col("reaching") - 1).alias("upstream")
    )


def cyclic_components(edges: DataFrame, group_cols: GroupColumns) -> DataFrame:
    """See `graphs.cyclic_components`. The edges must be distinct."""
    members = _find_cycle_members(edges, group_cols)
    upstream_counts = _count_upstream(edges, members, group_cols)
    return (
        members.groupBy(*group_cols, "component")
        .agg(sort_array(collect_list("node")).alias("members"))
        .join(upstream_counts, [*group_cols, "component"])
        .select(
            *group_cols,
            "members",
            (col("reaching") - size("members")).alias("upstream"),
        )
    )


def _find_cycle_members(edges: DataFrame, group_cols: GroupColumns) -> DataFrame:
    """Return each `node` on a cycle with its strongly connected `component`, identified by a member.

    A node whose minimum forward and backward labels match is in the same component as that label.
    An edge whose endpoints differ in either label belongs to no component. Both are removed from
    the graph, and the remaining subgraphs are searched again.
    """
    members = (
        _distinct_endpoints(edges, group_cols, "source")
        .withColumn("component", col("node"))
        .limit(0)
    )
    while not (edges := _trim_acyclic_chains(edges, group_cols)).isEmpty():
        labels = _min_reachable_bidirectional(edges, group_cols)
        source_labels, target_labels = (
            labels.withColumnRenamed("node", endpoint)
            for endpoint in ("source", "target")
        )
        labeled_edges = edges.join(source_labels, [*group_cols, "source"])
        same_label_edges = materialize(
            labeled_edges.join(
                target_labels, [*group_cols, "target", "ahead", "behind"]
            )
        )
        is_resolved = col("ahead") == col("behind")
        members = members.union(
            same_label_edges.filter(is_resolved).select(*group_cols, "source", "ahead")
        )
        edges = same_label_edges.filter(~is_resolved).select(
            *group_cols, "source", "target"
        )
    return materialize(members.distinct())


def _trim_acyclic_chains(edges: DataFrame, group_cols: GroupColumns) -> DataFrame:
    """Drop chains that end at a sink or start at a source, as they cannot be part of a cycle."""
    return _reverse_edges(
        _drop_dead_ends(_reverse_edges(_drop_dead_ends(edges, group_cols)), group_cols)
    )


def _drop_dead_ends(edges: DataFrame, group_cols: GroupColumns) -> DataFrame:
    chain_exits = _resolve_chain_exits(
        _find_single_successor_nodes(edges, group_cols), group_cols
    ).withColumnRenamed("node", "target")
    return materialize(
        edges.join(chain_exits, [*group_cols, "target"], "left")
        .withColumn("node", coalesce("exit", "target"))
        .join(edges.withColumnRenamed("source", "node"), [*group_cols, "node"], "semi")
        .select(*group_cols, "source", "target")
    )


def _min_reachable_bidirectional(
    edges: DataFrame, group_cols: GroupColumns
) -> DataFrame:
    """For each `node`, find the minimum node reachable forward (`ahead`) and backward (`behind`)."""
    bidirectional_edges = edges.withColumn("forward", lit(True)).unionByName(
        _reverse_edges(edges).withColumn("forward", lit(False))
    )
    labels = (
        _propagate_min_label(bidirectional_edges, [*group_cols, "forward"])
        .groupBy(*group_cols, "node")
        .agg(
            F.max(when(col("forward"), col("least"))).alias("ahead"),
            F.max(when(~col("forward"), col("least"))).alias("behind"),
        )
    )
    return materialize(labels)


def _propagate_min_label(edges: DataFrame, group_cols: GroupColumns) -> DataFrame:
    """For each `node`, find the minimum node reachable from it (`least`), including itself.

    Nodes are ordered by hash and also adopt their label's label (pointer jumping), so a label
    propagates along a long chain in few iterations regardless of id order.
    """

    def propose_labels(state: DataFrame) -> DataFrame:
        return (
            edges.unionByName(_labels_as_edges(state, group_cols))
            .join(state.withColumnRenamed("node", "target"), [*group_cols, "target"])
            .select(*group_cols, col("source").alias("node"), "best")
        )

    min_labels = _relax_until_converged(
        _initial_labels(edges, group_cols), group_cols, propose_labels
    )
    return min_labels.select(*group_cols, "node", col("best.node").alias("least"))


def _count_upstream(
    edges: DataFrame, members: DataFrame, group_cols: GroupColumns
) -> DataFrame:
    """Count the nodes that can reach each `component` (`reaching`), including its own members."""
    condensed_edges = edges
    for endpoint in ("source", "target"):
        labeled_edges = condensed_edges.join(
            members.withColumnRenamed("node", endpoint), [*group_cols, endpoint], "left"
        )
        condensed_edges = labeled_edges.withColumn(
            endpoint, coalesce("component", endpoint)
        ).drop("component")
    condensed_edges = materialize(
        condensed_edges.filter(col("source") != col("target")).distinct()
    )
    components = _distinct_endpoints(members, group_cols, "component")
    chain_exits, contracted_edges = _contract_chains(
        condensed_edges, group_cols, keep=components
    )

    def advance_frontier(frontier: DataFrame, visited: DataFrame) -> DataFrame:
        predecessors = _get_incoming_edges(frontier, contracted_edges, group_cols)
        predecessors = predecessors.select(
            *group_cols, col("source").alias("node"), "component"
        ).distinct()
        return predecessors.join(visited, predecessors.columns, "anti")

    reached = _expand_frontiers(
        components.withColumn("component", col("node")), advance_frontier
    )

    # A reached node also represents the chains that end at it and the rest of its component.
    other_members = members.filter(col("node") != col("component")).select(
        *group_cols, "component"
    )
    collapsed_nodes = chain_exits.select(*group_cols, col("exit").alias("node")).union(
        other_members
    )
    return (
        reached.join(
            materialize(collapsed_nodes.groupBy(*group_cols, "node").count()),
            [*group_cols, "node"],
            "left",
        )
        .groupBy(*group_cols, "component")
        .agg(F.sum(null_to_zero("count") + 1).alias("reaching"))
    )


def _contract_chains(
    edges: DataFrame, group_cols: GroupColumns, keep: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Contract the nodes with out-degree 1, except those in `keep`.

    Returns the chain exit of each contracted node, and the remaining nodes' edges, redirected to
    those exits and weighted by `hops`.
    """
    chain_nodes = _find_single_successor_nodes(edges, group_cols)
    if keep is not None:
        chain_nodes = chain_nodes.join(keep, [*group_cols, "node"], "anti")
    chain_nodes = materialize(chain_nodes)
    chain_exits = _resolve_chain_exits(chain_nodes, group_cols)
    contracted_edges = (
        edges.join(
            chain_nodes.withColumnRenamed("node", "source"),
            [*group_cols, "source"],
            "anti",
        )
        .join(
            chain_exits.withColumnRenamed("node", "target"),
            [*group_cols, "target"],
            "left",
        )
        .select(
            *group_cols,
            "source",
            coalesce("exit", "target").alias("target"),
            (null_to_zero("hops") + 1).alias("hops"),
        )
    )
    return chain_exits, materialize(contracted_edges)


def _find_single_successor_nodes(
    edges: DataFrame, group_cols: GroupColumns
) -> DataFrame:
    """Return each `node` with out-degree 1, with its successor as `parent`."""
    return (
        edges.groupBy(*group_cols, col("source").alias("node"))
        .agg(F.min("target").alias("parent"), F.count("*").alias("value"))
        .filter(col("value") == 1)
    )


def _resolve_chain_exits(chain_nodes: DataFrame, group_cols: GroupColumns) -> DataFrame:
    """For each chain `node`, find the first node past the chain (`exit`) and the `hops` to it."""
    folded = fold_ancestors_with_joins(chain_nodes, group_cols, add)
    return materialize(folded.withColumnsRenamed({"parent": "exit", "value": "hops"}))


def _expand_frontiers(
    initial_frontier: DataFrame,
    advance_frontier: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Run a breadth-first traversal and return the union of all its frontiers.

    `advance_frontier` computes the next frontier from the current one and all rows visited so far.
    Frontiers are compacted in tiers, so plan size and rewrites per row stay logarithmic.
    """
    frontier = materialize(initial_frontier)
    frontiers = []
    for iteration in count(1):
        frontiers.append(frontier)
        if frontier.isEmpty():
            return union_all(frontiers)
        merge_interval = _FRONTIERS_PER_MERGE
        while iteration % merge_interval == 0:
            frontiers[-_FRONTIERS_PER_MERGE:] = [
                materialize(union_all(frontiers[-_FRONTIERS_PER_MERGE:]))
            ]
            merge_interval *= _FRONTIERS_PER_MERGE
        frontier = materialize(advance_frontier(frontier, union_all(frontiers)))


def _relax_until_converged(
    initial_state: DataFrame,
    group_cols: GroupColumns,
    propose_labels: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Repeatedly lower each node's `best` to its smallest candidate label until none improves."""
    state = materialize(initial_state.withColumn("improved", lit(True)))
    while not state.filter("improved").isEmpty():
        current = state.withColumn("improved", lit(False))
        candidates = propose_labels(state).withColumn("improved", lit(True))
        state = materialize(
            current.unionByName(candidates)
            .groupBy(*group_cols, "node")
            .agg(F.min(struct("best", "improved")).alias("least"))
            .select(*group_cols, "node", "least.*")
        )
    return state.drop("improved")


def _find_sink_nodes(edges: DataFrame, group_cols: GroupColumns) -> DataFrame:
    in_degrees = edges.groupBy(*group_cols, col("target").alias("node")).agg(
        F.count("*").alias("degree")
    )
    return in_degrees.join(
        _distinct_endpoints(edges, group_cols, "source"), [*group_cols, "node"], "anti"
    )


def _get_incoming_edges(
    nodes: DataFrame, edges: DataFrame, group_cols: GroupColumns
) -> DataFrame:
    return edges.join(
        nodes.withColumnRenamed("node", "target"), [*group_cols, "target"]
    )


def _distinct_endpoints(
    df: DataFrame, group_cols: GroupColumns, endpoint_col: str
) -> DataFrame:
    return df.select(*group_cols, col(endpoint_col).alias("node")).distinct()


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"source": col("target"), "target": col("source")})


def _initial_labels(edges: DataFrame, group_cols: GroupColumns) -> DataFrame:
    nodes = edges.select(
        *group_cols, explode(array("source", "target")).alias("node")
    ).distinct()
    return nodes.withColumn("best", struct(xxhash64("node"), "node"))


def _labels_as_edges(labels: DataFrame, group_cols: GroupColumns) -> DataFrame:
    return labels.select(
        *group_cols, col("node").alias("source"), col("best.node").alias("target")
    )
