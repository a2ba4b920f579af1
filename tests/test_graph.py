import random
from collections import defaultdict

import pytest

from carepanel import workspace
from carepanel.operators.graph import connected_components, shortest_paths_to_goals
from tests.support import assert_rows_equal


def reference_distances(start, neighbours):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


@pytest.fixture(scope="module")
def tangles():
    """Return the edges of many small, disjoint random graphs with cycles, self-loops, branches and sinks."""
    rng = random.Random(3)
    edges = set()
    for graph_id in range(150):
        nodes = [
            f"{graph_id}-{rng.choice('aZé')}{index}"
            for index in range(rng.randint(2, 14))
        ]
        edges |= {
            tuple(rng.choices(nodes, k=2))
            for _ in range(rng.randint(1, 2 * len(nodes)))
        }
    return sorted(edges)


@pytest.fixture
def pass_sizes(monkeypatch):
    """Record the number of rows checkpointed by each iteration."""
    row_counts = []
    original_replace = workspace.IterationCheckpoint.replace

    def replace_spy(checkpoint, df):
        checkpointed_df = original_replace(checkpoint, df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(workspace.IterationCheckpoint, "replace", replace_spy)
    return row_counts


def compute_routes(spark, edges, goals, **options):
    rows = [(source, target, target in goals) for source, target in edges]
    return shortest_paths_to_goals(
        spark.createDataFrame(rows, "source string, target string, finished boolean"),
        **options,
    )


@pytest.mark.parametrize("nearest_only", [False, True])
def test_shortest_paths_match_breadth_first_search(spark, tangles, nearest_only):
    goals = {target for _, target in tangles if target.endswith(("0", "1"))}
    edges = [edge for edge in tangles if edge[0] not in goals]
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    expected = []
    for source in list(successors):
        goal_distances = {
            node: hops
            for node, hops in reference_distances(source, successors).items()
            if node in goals
        }
        min_hops = min(goal_distances.values(), default=None)
        expected += [
            (source, goal, hops)
            for goal, hops in goal_distances.items()
            if hops == min_hops or not nearest_only
        ]
    assert_rows_equal(
        compute_routes(spark, edges, goals, nearest_only=nearest_only), expected
    )


def test_connected_components_match_flood_fill(spark, tangles):
    neighbours = defaultdict(set)
    for source, target in tangles:
        neighbours[source].add(target)
        neighbours[target].add(source)
    expected = [
        (node, min(reference_distances(node, neighbours))) for node in list(neighbours)
    ]
    components_df = connected_components(
        spark.createDataFrame(tangles * 2, "source string, target string")
    )
    assert_rows_equal(
        components_df,
        [(node, component) for node, component in expected if node != component],
    )


def test_long_chain_converges_in_few_iterations(spark, pass_sizes):
    nodes = [f"{index:04d}" for index in range(500)]
    random.Random(4).shuffle(nodes)
    edges = list(zip(nodes[1:], nodes))
    assert_rows_equal(
        compute_routes(spark, edges, {nodes[0]}),
        [(node, nodes[0], hops) for hops, node in enumerate(nodes) if hops],
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "source string, target string")
    )
    assert_rows_equal(
        components_df, [(node, "0000") for node in nodes if node != "0000"]
    )
    assert len(pass_sizes) <= 22 and max(pass_sizes) <= len(edges)


def test_hub_node_does_not_cross_join_predecessors_and_successors(spark, pass_sizes):
    edges = [
        edge
        for n in range(200)
        for edge in [(f"in{n}", "hub"), ("hub", f"out{n}"), (f"out{n}", "goal")]
    ]
    assert compute_routes(spark, edges, {"goal"}).count() == 401
    assert max(pass_sizes) <= len(edges) + 401


def test_deep_layered_graph_converges_quickly_without_rewriting_resolved_paths(
    spark, pass_sizes
):
    layered_edges = [
        (f"{level}{src}", f"{level - 1}{dst}")
        for level in range(1, 41)
        for src in "ab"
        for dst in "ab"
    ]
    direct_edges = [(f"site{index}", "0a") for index in range(5000)]
    expected = [
        (f"{level}{src}", f"0{dst}", level)
        for level in range(1, 41)
        for src in "ab"
        for dst in "ab"
    ]
    assert_rows_equal(
        compute_routes(spark, layered_edges + direct_edges, {"0a", "0b"}),
        expected + [(*edge, 1) for edge in direct_edges],
    )
    assert len(pass_sizes) <= 8 and max(pass_sizes[1:]) <= 2 * len(layered_edges)
