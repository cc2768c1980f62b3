"""Compare graph algorithms with reference solutions on topologies that are hard for iterative methods."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from cabgrid import routed_trips
from cabgrid.graph.communities import find_communities
from cabgrid.graph.components import with_component
from cabgrid.graph.pagerank import rank_cells
from cabgrid.graph.paths import paths_from_hub, shortest_paths
from cabgrid.plans import network
from cabgrid.plans.catalog import load_sql
from tests.comparing import run_sql
from tests.made_up import make_df, make_trip


def count_trips_by_route(data_dir: str) -> dict[tuple[str, str], int]:
    rows = run_sql(data_dir, load_sql("route_counts_cell")).to_pylist()
    return {(row["start_cell"], row["end_cell"]): row["trips"] for row in rows}


def make_routed_trips(spark, routes):
    return routed_trips(
        make_df(spark, [make_trip(start, end) for start, end in routes])
    )


def solve_pagerank(route_counts: dict[tuple[str, str], int]) -> dict[str, float]:
    index = {
        cell: i
        for i, cell in enumerate({cell for route in route_counts for cell in route})
    }
    transitions = np.zeros((len(index), len(index)))
    for (start, end), trips in route_counts.items():
        transitions[index[end], index[start]] = trips
    transitions[:, transitions.sum(axis=0) == 0] = 1
    teleport = np.full(len(index), 0.15 / len(index))
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transitions / transitions.sum(axis=0), teleport
    )
    return dict(zip(index, scores))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_pagerank_is_within_one_percent_of_exact_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores = dict(network.cell_pagerank(spark, data_dir).collect())
    assert scores == pytest.approx(
        solve_pagerank(count_trips_by_route(data_dir)), rel=0.01
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_pagerank_handles_chains_spider_traps_and_dangling_nodes(spark):
    chain = [(f"{x}.1", f"{x + 1}.1") for x in range(1, 30)]
    spider_trap_edges = [(f"{x}.7", "5.5") for x in range(1, 20)]
    routes = [
        *chain,
        ("30.1", "29.1"),
        ("5.5", "5.5"),
        *spider_trap_edges,
        ("3.1", "9.9"),
    ]
    scores = dict(rank_cells(make_routed_trips(spark, routes)).collect())
    assert scores == pytest.approx(solve_pagerank(Counter(routes)), rel=0.01)


def test_connected_components_span_long_chains_with_random_ids(spark):
    nodes = random.Random(5).sample(range(1000), 600)
    chains = [nodes[:400], nodes[400:598], nodes[598:599], nodes[599:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        (nodes[599], nodes[599])
    ]
    labelled_df = with_component(
        spark.createDataFrame([(node,) for node in nodes], "node int"),
        "node",
        spark.createDataFrame(edges * 2, "one int, other int"),
        "label",
    )
    assert sorted(labelled_df.collect()) == sorted(
        (node, min(chain)) for chain in chains for node in chain
    )


def test_shortest_paths_minimize_time_then_hops(spark):
    chain = [(node, node + 1, 1) for node in range(12)]
    edges = [*chain, (0, 12, 13), (0, 3, 3), (5, 5, 1), (6, 0, 1), (99, 0, 1)]
    paths = shortest_paths(
        spark.createDataFrame(edges, "source int, target int, weight long"),
        spark.createDataFrame([(0,)], "node int"),
    )
    assert sorted(paths.collect()) == [
        (node, node, node if node < 3 else node - 2) for node in range(13)
    ]


def test_isolated_hub_reaches_only_itself(spark):
    paths = paths_from_hub(
        make_routed_trips(spark, [("5.5", "5.5"), ("5.5", "5.5"), ("1.1", "2.2")])
    )
    assert paths.collect() == [("5.5", 0, 0)]


def test_community_detection_recovers_planted_partition(spark):
    groups = [[f"{x}.{y}" for y in range(1, 7)] for x in (10, 20, 30, 40)]
    internal_edges = [route for group in groups for route in permutations(group, 2)]
    bridges = [(left[0], right[1]) for left, right in zip(groups, groups[1:])]
    result = find_communities(
        make_routed_trips(spark, [*internal_edges, *bridges, ("7.7", "7.7")])
    ).collect()
    expected = {cell: group[0] for group in groups for cell in group}
    assert {row.cell: row.community for row in result} == {"7.7": "7.7", **expected}


def compute_louvain_modularity(route_counts: dict[tuple[str, str], int]) -> float:
    """Return the modularity of the sequential Louvain method, moving one node at a time until convergence."""
    adjacency = defaultdict(Counter)
    for (start, end), trips in route_counts.items():
        adjacency[start][end] += trips
        adjacency[end][start] += trips
    total_degree = 2 * sum(route_counts.values())
    degree = {node: adjacency[node].total() for node in sorted(adjacency)}
    labels = {node: node for node in degree}
    volume = Counter(degree)
    moved = True
    while moved:
        moved = False
        for node in degree:
            prev_label, weights = labels[node], Counter({labels[node]: 0})
            volume[prev_label] -= degree[node]
            for neighbour in sorted(adjacency[node].keys() - {node}):
                weights[labels[neighbour]] += adjacency[node][neighbour]
            gains = {
                label: weight * total_degree - volume[label] * degree[node]
                for label, weight in weights.items()
            }
            labels[node] = max(gains, key=gains.get)
            volume[labels[node]] += degree[node]
            moved |= labels[node] != prev_label
    if len(set(labels.values())) == len(labels):
        return sum(
            adjacency[node][node] / total_degree - (degree[node] / total_degree) ** 2
            for node in degree
        )
    community_edges = Counter()
    for (start, end), trips in route_counts.items():
        community_edges[labels[start], labels[end]] += trips
    return compute_louvain_modularity(community_edges)


def test_communities_approach_reference_modularity_with_correct_statistics(
    spark, sample_dir
):
    result = network.route_communities(spark, sample_dir).collect()
    labels = {row.cell: row.community for row in result}
    volume, internal_degree = Counter(), Counter()
    for route, trips in count_trips_by_route(sample_dir).items():
        for cell in route:
            volume[labels[cell]] += trips
            internal_degree[labels[cell]] += trips * (
                labels[route[0]] == labels[route[1]]
            )

    total_degree = volume.total()
    assert (
        len(result) == len(labels)
        and sum(row.trip_ends for row in result) == total_degree
    )
    hubs = {
        row.community: row.cell
        for row in sorted(result, key=lambda row: (row.trip_ends, row.cell))
    }
    for row in result:
        assert row.hub == hubs[row.community]
        assert row.inside_share == pytest.approx(
            internal_degree[row.community] / volume[row.community]
        )
    modularity = sum(
        internal_degree[label] / total_degree - (volume[label] / total_degree) ** 2
        for label in volume
    )
    assert modularity > 0.99 * compute_louvain_modularity(
        count_trips_by_route(sample_dir)
    )


@pytest.mark.parametrize("query", [network.cell_pagerank, network.route_communities])
def test_empty_input_returns_no_cells(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
