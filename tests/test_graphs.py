"""Test graph algorithms on graphs whose depth far exceeds the number of iterations."""

import random

from feedtide.operators.graphs import connected_components, find_roots, traverse_links
from tests.support import sort_records, rows, table


def test_find_roots_handles_long_chains_trees_and_cycles(spark):
    rng = random.Random(1)
    parents = {n: n - 1 for n in range(1, 300)}
    parents |= {n: rng.randrange(1000, 1210) for n in range(1000, 1200)}
    parents |= {5000: 5000, 5001: 5002, 5002: 5001, 5003: 5002}

    def find_expected_root(node):
        for depth in range(1, len(parents) + 1):
            node = parents[node]
            if node not in parents:
                return node, depth
        return None, None

    links = [("a", node, parent) for node, parent in parents.items()] + [("b", 0, 299)]
    roots = find_roots(
        table(spark, "scope STRING, node BIGINT, parent BIGINT", links), ["scope"]
    )
    assert rows(roots) == sort_records(
        [
            *(("a", node, *find_expected_root(node)) for node in parents),
            ("b", 0, 299, 1),
        ]
    )


def test_traversal_visits_each_node_once_and_stops_at_end_or_cycle(spark):
    path = [0, *random.Random(2).sample(range(1, 16), 15)]
    edges = list(zip(path, path[1:]))
    links = [("ends", *edge) for edge in edges] + [
        ("loops", *edge) for edge in [*edges[:10], (path[10], path[3])]
    ]
    links.append(("ends", 99, 0))
    start_nodes = table(spark, "scope STRING, node BIGINT", [("ends", 0), ("loops", 0)])
    visited = traverse_links(
        start_nodes,
        table(spark, "scope STRING, node BIGINT, next_node BIGINT", links),
        ["scope"],
    )
    assert rows(visited, "scope", "hop", "node") == [
        *(("ends", hop, node) for hop, node in enumerate(path)),
        *(("loops", hop, node) for hop, node in enumerate(path[:11])),
    ]


def test_connected_components_of_path_star_sparse_graph_and_isolated_nodes(spark):
    rng = random.Random(3)
    path = rng.sample(range(120), 120)
    edges = [
        *zip(path, path[1:]),
        *((400, n) for n in range(200, 400)),
        (900, 900),
        (5, 5),
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(110)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    result = connected_components(table(spark, "a BIGINT, b BIGINT", edges * 2))
    assert rows(result) == sorted(
        (node, min(component)) for node, component in components.items()
    )
