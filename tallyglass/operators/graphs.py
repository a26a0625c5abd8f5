"""Graph algorithms over many independent directed graphs, one per group.

An edge has the group columns, `source` and `target`. Duplicate edges count once, and self-loops are
not allowed. The edges of each graph are counted first. Graphs within `MAX_EDGES_PER_TASK` need one
shuffle and an in-memory search. Larger graphs are split into connected components, and components
that are still too large fall back to the equivalent algorithms in `graph_joins`.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_set, inline_outer, lit, struct
from pyspark.sql.pandas.types import from_arrow_type

from tallyglass.operators import graph_joins, graph_search
from tallyglass.operators.joins import split_by_group_size
from tallyglass.scratch import materialize

MAX_EDGES_PER_TASK = 50_000

_NEAREST_SINK_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "degree": pa.int64(),
        "sink": pa.int64(),
        "distance": pa.int64(),
    }
)
_SINK_TYPE = pa.struct(
    {"node": pa.int64(), "degree": pa.int64(), "upstream": pa.int64()}
)
_COMPONENT_TYPE = pa.struct({"members": pa.list_(pa.int64()), "upstream": pa.int64()})

# Pickle the search module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(graph_search)


def nearest_sinks(
    edges: DataFrame, group_cols: Sequence[str], *, in_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each non-sink `node` with its out-`degree`, nearest `sink` and `distance` to it.

    A sink is a node with no outgoing edges. Ties resolve to the smallest sink. `sink` and
    `distance` are null if no sink is reachable.
    """
    small_df, large_df = _split_by_component_size(edges, group_cols, in_task)
    local_results = _run_local_search(
        small_df, group_cols, graph_search.nearest_sinks, _NEAREST_SINK_TYPE
    )
    return (
        local_results
        if large_df is None
        else local_results.unionByName(graph_joins.nearest_sinks(large_df, group_cols))
    )


def sinks(
    edges: DataFrame, group_cols: Sequence[str], *, in_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each sink as `node`, with its in-`degree` and the number of nodes `upstream` of it."""
    small_df, large_df = _split_by_component_size(edges, group_cols, in_task)
    local_results = _run_local_search(
        small_df, group_cols, graph_search.sinks, _SINK_TYPE
    )
    return (
        local_results
        if large_df is None
        else local_results.unionByName(graph_joins.sinks(large_df, group_cols))
    )


def cyclic_components(
    edges: DataFrame, group_cols: Sequence[str], *, in_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each strongly connected component with two or more nodes.

    `members` lists them in ascending order, and `upstream` counts the other nodes that reach them.
    """
    small_df, large_df = _split_by_component_size(edges, group_cols, in_task)
    local_results = _run_local_search(
        small_df, group_cols, graph_search.cyclic_components, _COMPONENT_TYPE
    )
    if large_df is None:
        return local_results
    return local_results.unionByName(
        graph_joins.cyclic_components(large_df, group_cols)
    )


def _split_by_component_size(
    edges: DataFrame, group_cols: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split edges into subgraphs (`piece`) within `limit` and the deduplicated rest, if any."""
    small_df, large_df = split_by_group_size(edges, group_cols, limit)
    small_graphs = small_df.withColumn("piece", lit(0))
    if large_df is None:
        return small_graphs, None
    labeled_edges = graph_joins.label_connected_components(
        materialize(large_df.distinct()), group_cols
    )
    small_df, large_df = split_by_group_size(
        labeled_edges, [*group_cols, "piece"], limit
    )
    return small_graphs.unionByName(small_df), (
        None if large_df is None else materialize(large_df.drop("piece"))
    )


def _run_local_search(
    edges: DataFrame,
    group_cols: Sequence[str],
    search_fn: Callable,
    result_type: pa.DataType,
) -> DataFrame:
    result_list_type = pa.list_(result_type)

    @arrow_udf(from_arrow_type(result_list_type))
    def search_graphs(sources: pa.Array, targets: pa.Array) -> pa.Array:
        graphs = (
            zip(src_ids.as_py(), dst_ids.as_py())
            for src_ids, dst_ids in zip(sources, targets)
        )
        return pa.array(map(search_fn, graphs), result_list_type, size=len(sources))

    edge_list = collect_set(struct("source", "target"))
    graphs = edges.groupBy(*group_cols, "piece").agg(edge_list.alias("edges"))
    results = graphs.select(
        *group_cols, search_graphs("edges.source", "edges.target").alias("found")
    )
    # Unlike `inline`, `inline_outer` adds no filter that would evaluate the UDF a second time.
    return results.select(*group_cols, inline_outer("found")).dropna(
        subset=result_type.names[0]
    )
