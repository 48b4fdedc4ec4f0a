"""Tests comparing pointer jumping with naive traversal on graphs with long chains and cycles."""

import random

import pytest

from lakeferry.operators.hierarchy import (
    find_roots,
    rollup_totals,
    find_nearest_covering_ancestor,
)
from tests.support import assert_rows, create_df


@pytest.fixture(scope="module")
def parents() -> dict[int, int | None]:
    rng = random.Random(2)
    chain = {node: node + 1 for node in range(70)} | {70: None}
    long_cycle = {node: 100 + (node + 1) % 20 for node in range(100, 120)}
    cycle_tail = {node: node - 1 for node in range(120, 130)}
    corner_cases = {
        200: 200,
        201: 202,
        202: 201,
        203: 202,
        204: 999,
        205: 204,
        206: None,
    }
    random_graph = {
        node: rng.choice([None, *range(300, 345)]) for node in range(300, 340)
    }
    # Randomize node IDs so that the smallest ID can appear anywhere in a cycle.
    id_map = dict(enumerate(rng.sample(range(1000), 1000))) | {None: None}
    edges = chain | long_cycle | cycle_tail | corner_cases | random_graph
    return {id_map[node]: id_map[parent] for node, parent in edges.items()}


def walk_ancestors(parents: dict, start: int) -> list[int]:
    """Return `start` and its ancestors, stopping at a root or before revisiting a node."""
    path = [start]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_find_roots(spark, parents):
    def get_expected_root(node):
        path = walk_ancestors(parents, node)
        if parents[path[-1]] in path:
            return min(path[path.index(parents[path[-1]]) :]), None, True
        return path[-1], len(path) - 1, False

    result = find_roots(create_df(spark, "node int, parent int", parents.items()))
    assert_rows(
        result, [(node, parents[node], *get_expected_root(node)) for node in parents]
    )


def test_rollup_totals_counts_each_node_once(spark, parents):
    nodes = [(node, parent, 1, node) for node, parent in parents.items()]
    subtrees = {
        node: [m for m in parents if node in walk_ancestors(parents, m)]
        for node in parents
    }
    schema = "node int, parent int, size int, worth int"
    result = rollup_totals(create_df(spark, schema, nodes), ["size", "worth"])
    assert_rows(
        result,
        [(node, len(members), sum(members)) for node, members in subtrees.items()],
    )


def test_find_nearest_covering_ancestor(spark, parents):
    rng = random.Random(3)
    capacity = {
        node: rng.choice([None, 1, 1, 1, rng.randrange(100)]) for node in parents
    }
    requests = [
        (start, demand)
        for start in [*parents, -1, None]
        for demand in (None, 1, 50, 90)
    ]

    def get_expected_ancestor(start, demand):
        ancestors = (
            walk_ancestors(parents, start)[1:] if start in parents and demand else []
        )
        covering = (
            (n, hops)
            for hops, n in enumerate(ancestors, 1)
            if (capacity[n] or 0) >= demand
        )
        return next(covering, (None, None))

    nodes = [(node, parent, capacity[node]) for node, parent in parents.items()]
    result = find_nearest_covering_ancestor(
        create_df(spark, "node int, parent int, capacity int", nodes),
        create_df(spark, "start int, need int", requests),
    )
    assert_rows(
        result, [(*request, *get_expected_ancestor(*request)) for request in requests]
    )


def test_empty_graph(spark):
    nodes_df = create_df(spark, "node int, parent int, capacity int", [])
    assert rollup_totals(nodes_df, ["capacity"]).isEmpty()
    requests_df = create_df(spark, "start int, need int", [(1, 1)])
    assert_rows(
        find_nearest_covering_ancestor(nodes_df, requests_df), [(1, 1, None, None)]
    )
