"""Graph traversal and connected components at any depth, in a logarithmic number of iterations.

Each iteration uses aggregations and equi-joins, so high-degree nodes are pre-aggregated before the
shuffle or split by adaptive query execution. Results are materialized to shared storage, which
truncates lineage and lets the computation survive executor loss.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from feedtide.functions import exprs
from feedtide.session import materialize, materialize_with_metrics

_JUMPS_PER_PASS = 3


def find_roots(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node`` by following its single ``parent`` link.

    Both are null if the path leads into a cycle. Pointer jumping replaces each node's ancestor with
    that ancestor's own. Every iteration resolves at least one node while a root is still reachable, so
    if none is resolved, all remaining nodes lead into cycles.
    """
    pending = materialize(
        edges.selectExpr(
            *group_keys, "node", "parent AS root", "1L AS depth", "false AS arrived"
        ),
        "links",
    )
    resolved: list[DataFrame] = []
    while True:
        ancestors = reduce(DataFrame.union, resolved, pending).toDF(
            *group_keys, "root", "beyond", "steps", "final"
        )
        for _ in range(_JUMPS_PER_PASS):
            pending = pending.join(ancestors, [*group_keys, "root"], "left").selectExpr(
                *group_keys,
                "node",
                "coalesce(beyond, root) AS root",
                "depth + coalesce(steps, 0) AS depth",
                "coalesce(final, true) AS arrived",
            )
        updated, metrics = materialize_with_metrics(
            pending,
            "ancestors",
            "count_if(arrived) AS arrivals",
            "count_if(NOT arrived) AS waiting",
        )
        resolved.append(updated.filter("arrived"))
        pending = updated.filter("NOT arrived")
        if not (metrics["arrivals"] and metrics["waiting"]):
            return reduce(DataFrame.union, resolved, pending).selectExpr(
                *group_keys,
                "node",
                "if(arrived, root, NULL) AS root",
                "if(arrived, depth, NULL) AS depth",
            )


def traverse_links(
    start_nodes: DataFrame, edges: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return every ``node`` reachable via ``next_node`` from its group's start node, with its minimum ``hop``.

    Uses path doubling: the first n hops and all n-step jumps give the first 2n hops and all 2n-step jumps.
    """
    node_keys = [*group_keys, "node"]
    visited = start_nodes.selectExpr(*node_keys, "0L AS hop")
    jumps = edges.select(*node_keys, "next_node").filter("next_node IS NOT NULL")
    stride = 1
    while True:
        next_nodes = visited.join(jumps, node_keys).selectExpr(
            *group_keys, "next_node AS node", f"hop + {stride} AS hop"
        )
        visited, metrics = materialize_with_metrics(
            visited.union(next_nodes)
            .groupBy(*node_keys)
            .agg(*exprs("min(hop) AS hop")),
            "reached",
            f"count_if(hop = {2 * stride - 1}) AS unfinished",
        )
        if not metrics["unfinished"]:
            return visited
        doubled_jumps = jumps.join(
            jumps.toDF(*group_keys, "next_node", "beyond"), [*group_keys, "next_node"]
        )
        jumps = materialize(
            doubled_jumps.selectExpr(*node_keys, "beyond AS next_node"), "jumps"
        )
        stride = 2 * stride


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` in the two-column ``edges`` with the smallest node in its ``component``.

    A self-loop declares a node without connecting it. The graph is rewired until each component is a
    star, using the alternating large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). Neither step increases the edge count.
    """
    canonical_edges = materialize(
        edges.toDF("a", "b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct(),
        "edges",
    )
    current_edges = canonical_edges.filter("high != low")
    while True:
        nodes, metrics = materialize_with_metrics(
            current_edges.selectExpr("explode(array(high, low)) AS node", "low")
            .groupBy("node")
            .agg(*exprs("min(low) AS component", "count(*) AS degree")),
            "neighbourhoods",
            "count_if(component < node AND degree > 1) AS unsettled",
        )
        if not metrics["unsettled"]:
            break
        current_edges = materialize(
            _small_star(_large_star(current_edges, nodes)), "edges"
        )
    isolated_nodes = (
        canonical_edges.filter("high = low")
        .toDF("node", "component")
        .join(nodes, "node", "left_anti")
    )
    return nodes.drop("degree").unionByName(isolated_nodes)


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    return edges.join(nodes.toDF("low", "component", "degree"), "low").selectExpr(
        "high", "component AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(*exprs("min(low) AS least"))
    return (
        edges.join(min_neighbours, "high")
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )
