"""Graph traversal in a number of iterations that is logarithmic in the path length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwork.operators import joins
from moundwork.sources.scratch import (
    materialise,
    materialise_and_release,
    temporary_tables,
)


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` in `start_nodes` and all nodes reachable from them via `edges` (node, successor).

    The graph must be acyclic, with at most one successor per node. Each iteration follows the edges once and then
    doubles their span (pointer jumping). Paths stop at the next start node, so most edges are pruned early.
    """
    with temporary_tables() as retain:
        visited = start_nodes
        edges = materialise(
            edges.join(
                start_nodes.withColumnRenamed("node", "successor"),
                "successor",
                "left_anti",
            )
        )
        while True:
            frontier = materialise(
                edges.join(visited, "node", "left_semi").select(
                    F.col("successor").alias("node")
                )
            )
            if frontier.isEmpty():
                return retain(visited.distinct())
            visited = visited.union(frontier)
            next_hops = edges.select(
                F.col("node").alias("successor"), F.col("successor").alias("beyond")
            )
            two_hop_edges = edges.join(next_hops, "successor").select(
                "node", F.col("beyond").alias("successor")
            )
            edges = materialise_and_release(edges, two_hop_edges)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node in its connected component, given a two-column edge list.

    Returns (node, component) for every connected node except each component's minimum. Uses the alternating
    large-star and small-star algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), which never increases the number of edges or collects a node's adjacency list.
    """
    node_cols = edges.columns
    oriented_edges = edges.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("component")
    )
    graph = materialise(
        oriented_edges.filter(F.col("node") != F.col("component")).distinct()
    )
    while True:
        has_converged, max_degree = _check_convergence_and_degree(graph)
        if has_converged:
            return graph
        graph = materialise_and_release(
            graph,
            _apply_large_small_star(
                graph, has_busy_node=max_degree > joins.ROWS_PER_SALT
            ),
        )


def _apply_large_small_star(edges: DataFrame, has_busy_node: bool) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour, then the node and its smaller neighbours."""

    def with_min_neighbour(df: DataFrame, key: str) -> DataFrame:
        min_df = df.groupBy(F.col("node").alias(key)).agg(
            F.min("component").alias("lowest")
        )
        return (
            joins.lookup_join(df, min_df, [key], keys_from=edges)
            if has_busy_node
            else df.join(min_df, key, "left")
        )

    large_star = with_min_neighbour(edges, "component")
    small_star = with_min_neighbour(
        large_star.select("node", F.coalesce("lowest", "component").alias("component")),
        "node",
    )
    source_node = F.when(
        F.col("component") == F.col("lowest"), F.col("node")
    ).otherwise(F.col("component"))
    return small_star.select(
        source_node.alias("node"), F.col("lowest").alias("component")
    ).distinct()


def _check_convergence_and_degree(edges: DataFrame) -> tuple[bool, int | None]:
    """Return whether every node pointing to a lower node has degree 1 (convergence), and the maximum degree."""
    endpoints = edges.unpivot([], ["node", "component"], "role", "end")
    stats = endpoints.groupBy("end").agg(
        F.count("*").alias("links"), F.bool_or(F.col("role") == "node").alias("points")
    )
    return stats.agg(
        F.count_if(F.col("points") & (F.col("links") > 1)) == 0, F.max("links")
    ).first()
