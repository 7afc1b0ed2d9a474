"""Reachability in many independent graphs, given as rows of group columns, `source` and `target`.

A graph whose edges fit in one task is traversed in memory. Larger graphs use iterative joins, with
each iteration materialized to shared storage. Both strategies return the same rows.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from gleanery.operators.groups import split_by_size
from gleanery.operators.joins import join_on
from gleanery.workspace import materialize

Edges = list[tuple]
STEPS_BETWEEN_MERGES = 16


def min_reachable_nodes(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, computed in memory.

    Nodes are 0 to `num_nodes` - 1, with an undirected edge between each `a[i]` and `b[i]`.
    """
    parent = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        is_unmerged = parent[a] != parent[b]
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
    return parent


def _bfs_depths(adjacency: dict, start) -> dict:
    """Return the shortest path length to each node reachable from `start`."""
    depths, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency.get(node, ()):
            if neighbour not in depths:
                depths[neighbour] = depths[node] + 1
                queue.append(neighbour)
    return depths


def _build_adjacency(edges: Iterable[tuple]) -> dict:
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    return adjacency


def _label_small_graphs(
    edges: DataFrame,
    group_cols: Sequence[str],
    label_field: StructField,
    label_fn: Callable[[Edges], dict],
) -> DataFrame:
    """Apply `label_fn` to each group's edges. The caller must ensure each group fits in a task."""
    node_field = StructField("node", edges.schema["source"].dataType)
    schema = StructType(
        [*(edges.schema[name] for name in group_cols), node_field, label_field]
    )
    arrow_schema = to_arrow_schema(schema)

    def label_graph(key, graph):
        labels = label_fn(
            list(zip(graph["source"].to_pylist(), graph["target"].to_pylist()))
        )
        key_arrays = [[part.as_py()] * len(labels) for part in key]
        return pa.table(
            [*key_arrays, list(labels), list(labels.values())], schema=arrow_schema
        )

    return edges.groupBy(*group_cols).applyInArrow(label_graph, schema)


def shortest_depths(
    edges: DataFrame, group_cols: Sequence[str], root: str
) -> DataFrame:
    """Return each `node` reachable from `root`, with its shortest path length as `depth`.

    Every group with at least one edge includes a row for the root.
    """
    small_graphs, large_graphs = split_by_size(
        edges.select(*group_cols, "source", "target"), group_cols
    )
    depth_field = StructField("depth", IntegerType())
    depths = _label_small_graphs(
        small_graphs,
        group_cols,
        depth_field,
        lambda edge_list: _bfs_depths(_build_adjacency(edge_list), root),
    )
    return (
        depths
        if large_graphs is None
        else depths.union(_depths_by_joins(large_graphs, group_cols, root))
    )


def _depths_by_joins(
    edges: DataFrame, group_cols: Sequence[str], root: str
) -> DataFrame:
    """Run a distributed breadth-first search, joining only the frontier in each iteration."""
    roots = edges.select(
        *group_cols, F.lit(root).alias("node"), F.lit(0).alias("depth")
    )
    visited = frontier = materialize(roots.distinct())
    for depth in count(1):
        sources = frontier.select(*group_cols, F.col("node").alias("source"))
        out_edges = join_on(edges, sources, [*group_cols, "source"], "left_semi")
        targets = out_edges.select(
            *group_cols, F.col("target").alias("node")
        ).distinct()
        unvisited = join_on(
            targets, visited.drop("depth"), [*group_cols, "node"], "left_anti"
        )
        frontier = materialize(unvisited.withColumn("depth", F.lit(depth)))
        if frontier.isEmpty():
            return visited
        visited = visited.union(frontier)
        if depth % STEPS_BETWEEN_MERGES == 0:
            visited = materialize(visited)


def connected_components(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Label each `node` with the smallest node in its `component`. Self-loops are ignored."""

    def label_components(edge_list: Edges) -> dict:
        adjacency = _build_adjacency([*edge_list, *map(reversed, edge_list)])
        labels = {}
        for node in sorted(adjacency):
            if node not in labels:
                labels.update(dict.fromkeys(_bfs_depths(adjacency, node), node))
        return labels

    non_loop_edges = edges.where("source != target").select(
        *group_cols, "source", "target"
    )
    small_graphs, large_graphs = split_by_size(non_loop_edges, group_cols)
    component_field = StructField("component", edges.schema["source"].dataType)
    labelled = _label_small_graphs(
        small_graphs, group_cols, component_field, label_components
    )
    return (
        labelled
        if large_graphs is None
        else labelled.union(_components_by_joins(large_graphs, group_cols))
    )


def _components_by_joins(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Contract each component to a star around its smallest node, in O(log^2 n) iterations.

    Uses the large-star and small-star operations of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Edges point from the larger node to the smaller.
    """
    node_key = [*group_cols, "source"]

    def select_edges(df: DataFrame, source_col: str, target_col: str) -> DataFrame:
        return df.selectExpr(
            *group_cols, f"{source_col} AS source", f"{target_col} AS target"
        )

    def find_min_neighbours(df: DataFrame) -> DataFrame:
        return df.groupBy(*node_key).agg(
            F.min(F.least("source", "target")).alias("least")
        )

    def add_reverse_edges(df: DataFrame) -> DataFrame:
        return df.union(select_edges(df, "target", "source"))

    def large_star(df: DataFrame) -> DataFrame:
        """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
        undirected = add_reverse_edges(df)
        larger = join_on(
            undirected.where("target > source"),
            find_min_neighbours(undirected),
            node_key,
        )
        return materialize(select_edges(larger, "target", "least").distinct())

    def small_star(df: DataFrame) -> DataFrame:
        """Connect each node and its smaller neighbours to the smallest of them."""
        min_neighbours = find_min_neighbours(df)
        smaller = select_edges(
            join_on(df, min_neighbours, node_key).where("target != least"),
            "target",
            "least",
        )
        return materialize(
            smaller.union(select_edges(min_neighbours, "source", "least")).distinct()
        )

    def has_converged(df: DataFrame) -> bool:
        by_node = add_reverse_edges(df).groupBy(*node_key)
        degrees = by_node.agg(F.min("target").alias("least"), F.count("*").alias("n"))
        return degrees.where("least < source AND n > 1").isEmpty()

    edges = small_star(large_star(edges))
    while not has_converged(edges):
        edges = small_star(large_star(edges))
    roots = select_edges(edges, "target", "target").distinct()
    return edges.union(roots).toDF(*group_cols, "node", "component")
