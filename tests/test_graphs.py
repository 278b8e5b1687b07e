import random
from collections import Counter
from unittest import mock

import pytest

from tallyhouse.operators import graphs
from tests.support import assert_same_rows, executed_plans, make_df

NUM_NODES = 700


@pytest.fixture(scope="module")
def edges() -> list[tuple[str, str, int]]:
    """Return (node, via, length) edges forming a long chain, ladders, dense layers, a star, cycles and a random subgraph."""
    rng = random.Random(2)
    pairs = {(n + 1, n) for n in range(300)}
    pairs |= {(n, n - offset) for n in range(312, 325) for offset in (1, 2, 3)}
    pairs |= {(n, via) for n in range(480, 490) for via in range(470, 480)} | {
        (490, n) for n in range(480, 490)
    }
    pairs |= {(470 + n, 290 + n) for n in range(10)} | {(491, 490)}
    pairs |= {(n, 330) for n in range(331, 450)}
    pairs |= {
        (450, 450),
        (451, 450),
        (460, 461),
        (461, 462),
        (462, 460),
        (463, 462),
        (463, 330),
    }
    pairs |= {
        (rng.randrange(500, NUM_NODES), rng.randrange(500, NUM_NODES))
        for _ in range(220)
    }
    node_ids = rng.sample(range(NUM_NODES), NUM_NODES)
    return [
        (str(node_ids[node]), str(node_ids[via]), rng.randint(1, 3))
        for node, via in sorted(pairs)
    ]


@pytest.fixture
def writes():
    with mock.patch.object(
        graphs, "materialized", wraps=graphs.materialized
    ) as materialize_spy:
        yield materialize_spy


def make_edges_df(spark, edges):
    return make_df(spark, "node string, via string, length long", edges)


def test_longest_paths_match_topological_order_reference(spark, edges, writes):
    initial_lengths = {str(node): node % 5 for node in range(NUM_NODES)}
    in_edges = {
        node: [edge[1:] for edge in edges if edge[0] == node]
        for node in initial_lengths
    }
    expected = {}
    while ready_nodes := [
        node
        for node in initial_lengths
        if node not in expected and all(via in expected for via, _ in in_edges[node])
    ]:
        expected |= {
            node: max(
                [
                    initial_lengths[node],
                    *(expected[via] + length for via, length in in_edges[node]),
                ]
            )
            for node in ready_nodes
        }
    paths_df = graphs.find_longest_paths(
        make_df(spark, "node string, length long", initial_lengths.items()),
        make_edges_df(spark, edges),
    )
    assert_same_rows(paths_df, expected.items())
    assert len(expected) < NUM_NODES and writes.call_count < 50


def test_nearest_origins_match_bellman_ford_reference(spark, edges, writes):
    origins = [edges[0][1], *map(str, range(0, NUM_NODES, 60))]
    expected = {origin: (0, origin) for origin in origins}
    for _ in range(NUM_NODES):
        for node, via, length in edges:
            if via in expected:
                expected[node] = min(
                    expected.get(node, (10**9,)),
                    (expected[via][0] + length, expected[via][1]),
                )
    nearest_df = graphs.find_nearest_origins(
        make_df(spark, "node string", {(node,) for node in origins}),
        make_edges_df(spark, edges),
    )
    assert_same_rows(nearest_df, [(node, *path) for node, path in expected.items()])
    assert writes.call_count < 50


def test_connected_components_match_disjoint_set_reference(spark, edges, writes):
    component_by_node = {}
    for node, via, _ in edges:
        merged = component_by_node.get(node, frozenset([node])) | component_by_node.get(
            via, frozenset([via])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    labels = graphs.find_connected_components(make_edges_df(spark, edges)).collect()
    components = [
        frozenset(node for node, node_label in labels if node_label == label)
        for label in {row.label for row in labels}
    ]
    assert Counter(components) == Counter(set(component_by_node.values())) and len(
        labels
    ) == len(component_by_node)
    assert writes.call_count < 50


def test_connected_components_do_not_broadcast(spark):
    chain_df = make_edges_df(spark, [(f"c{n + 1}", f"c{n}", 1) for n in range(20)])
    with executed_plans(spark) as plans:
        labels = dict(graphs.find_connected_components(chain_df).collect())
    assert (len(labels), len(set(labels.values()))) == (21, 1)
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


def test_converged_nodes_are_excluded_from_later_iterations(spark):
    edge_rows = [(f"c{n + 1}", f"c{n}", 1) for n in range(20)] + [
        (f"leaf{n}", "c0", 1) for n in range(1_000)
    ]
    nodes_df = make_df(
        spark,
        "node string, length long",
        [("c0", 0), *((node, 0) for node, _, _ in edge_rows)],
    )
    row_counts, original_relax = [], graphs._relax
    with mock.patch.object(
        graphs,
        "_relax",
        lambda df, *args: row_counts.append(df.count()) or original_relax(df, *args),
    ):
        lengths = dict(
            graphs.find_longest_paths(
                nodes_df, make_edges_df(spark, edge_rows)
            ).collect()
        )
    assert (len(lengths), lengths["leaf7"], lengths["c20"]) == (1_021, 1, 20)
    assert row_counts[0] > 2_000 and max(row_counts[2:]) < 50
