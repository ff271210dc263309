"""Tests for hierarchies and connected components, checked against sequential graph traversal."""

import random
from collections import defaultdict

import pytest

from tablework.operators.components import connected_components_by_key
from tablework.operators.hierarchy import (
    descendant_totals,
    get_lineage,
    build_hierarchy,
)
from tests.support import assert_rows_equal


def build_mixed_topology_edges():
    """Build a parent map with a star, a deep chain, a long cycle with attached trees, a self-loop and random edges."""
    rng = random.Random(1)
    parents = {0: None, 1: 9999, 2: 2, 3: 2} | dict.fromkeys(range(10, 60), 0)
    parents |= {node: node + 1 for node in range(100, 133)}
    cycle = rng.sample(range(200, 221), 21)
    parents |= dict(zip(cycle, cycle[1:] + cycle[:1]))
    parents |= {node: rng.randrange(200, node) for node in range(221, 260)}
    return parents | {node: rng.randrange(300, 360) for node in range(300, 360)}


def build_long_chain_into_cycle():
    """Build a rootless chain ending in a cycle, where each chain node has a lower ID than all its ancestors."""
    return {node: node + 1 for node in range(16)} | {16: 17, 17: 16}


def walk(parents, node):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


@pytest.mark.parametrize(
    "parents",
    [build_mixed_topology_edges(), build_long_chain_into_cycle()],
    ids=["tangled", "long tail"],
)
def test_hierarchy_matches_sequential_traversal(as_if_large, frame, parents):
    expected_lineage = []
    descendants_by_node = {node: [] for node in parents}
    for node in parents:
        path = walk(parents, node)
        next_node = parents[path[-1]]
        cycle_lineage = (None, None, "in_loop" if next_node == node else "below_loop")
        expected_lineage.append(
            (
                node,
                *(
                    cycle_lineage
                    if next_node in path
                    else (path[-1], len(path) - 1, "rooted")
                ),
            )
        )
        for depth, ancestor in enumerate(path[1:], 1):
            descendants_by_node[ancestor].append((depth, node))
    expected_totals = [
        (
            node,
            node,
            len(descendants),
            sum(value for _, value in descendants),
            max(descendants, default=[0])[0],
        )
        for node, descendants in descendants_by_node.items()
    ]

    edges_df = frame("node bigint, parent bigint", parents.items())
    hierarchy = build_hierarchy(edges_df)
    assert len(hierarchy.walks) <= 8
    assert_rows_equal(get_lineage(hierarchy), expected_lineage)
    assert_rows_equal(
        descendant_totals(hierarchy, edges_df.selectExpr("node", "node AS value")),
        expected_totals,
    )


def test_connected_components_handle_long_chains_and_hot_keys(as_if_large, frame):
    chain = random.Random(3).sample(range(200), 200)
    node_keys = [
        (node, f"link {index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    node_keys += [(node, "hot") for node in range(1000, 3000)]
    node_keys += [
        (500, "pair"),
        (501, "pair"),
        (501, "pair"),
        (600, "alone"),
        (601, None),
        (602, None),
    ]

    components = defaultdict(set)
    for node, label in connected_components_by_key(
        frame("node bigint, value string", node_keys), "value"
    ).collect():
        components[label].add(node)
    assert sorted(components.values(), key=min) == [
        set(range(200)),
        {500, 501},
        set(range(1000, 3000)),
    ]
    assert all(label in nodes for label, nodes in components.items())
