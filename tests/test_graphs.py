"""Tests for graph operators and graph-based reports, validated against reference implementations."""

import heapq
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from statistics import median_low

import numpy as np
import pytest

from dwellmap.operators.communities import find_communities
from dwellmap.operators.graph import connected_components, page_rank, shortest_paths
from dwellmap.plans.mobility.network import cell_travel_times, mobility_districts
from dwellmap.plans.stations.handovers import station_flow_rank, station_handovers
from dwellmap.specs import spec_path
from tests.support.results import assert_rows, rows, run_sql
from tests.support.tables import create_df

MOVES_SQL = """
    SELECT subscriber, (last_x, last_y), (x, y), seconds FROM cell_steps
    WHERE (x <> last_x OR y <> last_y) AND seconds <= 1800
"""


def components_of(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def exact_page_rank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transitions = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        transitions[nodes.index(src), nodes.index(dst)] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions = 0.85 * transitions / transitions.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transitions, 512)[0]))


def dijkstra(edges, origin):
    distances, frontier = {}, [(0, 0, origin)]
    while frontier:
        cost, hops, node = heapq.heappop(frontier)
        if node not in distances:
            distances[node] = (cost, hops)
            for src, dst, edge_cost in edges:
                if src == node:
                    heapq.heappush(frontier, (cost + edge_cost, hops + 1, dst))
    return distances


def modularity(weights, get_community):
    total_weight = sum(weights.values())
    internal_weight = 0
    volumes = Counter()
    for (src, dst), weight in weights.items():
        internal_weight += weight * (get_community(src) == get_community(dst))
        volumes[get_community(src)] += weight
        volumes[get_community(dst)] += weight
    return internal_weight / total_weight - sum(
        (volume / total_weight / 2) ** 2 for volume in volumes.values()
    )


def test_connected_components_of_paths_stars_and_cycles(spark):
    shuffled = random.Random(1).sample(range(1000, 1200), 200)
    edges = [
        *pairwise(range(70)),
        *pairwise(shuffled),
        *((9999, n) for n in range(5000, 5100)),
    ]
    edges += [(801, 802), (802, 803), (803, 801), (802, 801)]
    actual_df = connected_components(
        create_df(spark, [*edges, (900, 900)], "src int, dst int")
    )
    assert_rows(actual_df, components_of(edges).items())


def test_page_rank_with_dangling_nodes_and_closed_cycles(spark):
    edges = [
        (0, 1, 3),
        (0, 2, 1),
        (1, 0, 1),
        (0, 3, 1),
        (3, 4, 1),
        (4, 5, 1),
        (5, 3, 1),
        (6, 6, 2),
    ]
    edges += [(n, 0, 1) for n in range(10, 40)]
    scores = dict(
        rows(page_rank(create_df(spark, edges, "src int, dst int, weight int")))
    )
    assert scores == pytest.approx(exact_page_rank(edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_station_flow_rank(spark, hostile_dir):
    handovers = run_sql(hostile_dir, spec_path(station_handovers).read_text())
    expected = exact_page_rank(
        [(src, dst, n_subscribers) for src, dst, _, _, n_subscribers in handovers]
    )
    assert dict(rows(station_flow_rank(spark, hostile_dir))) == pytest.approx(
        expected, rel=1e-3
    )


def test_shortest_paths_minimize_cost_then_hop_count(spark):
    edges = [(n, n + 1, 1) for n in range(20)] + [
        (0, 20, 99),
        (0, 5, 5),
        (20, 0, 1),
        (77, 3, 1),
    ]
    edges_df = create_df(spark, edges, "src int, dst int, cost int")
    actual_df = shortest_paths(edges_df, create_df(spark, [(0,)], "node int"))
    assert_rows(
        actual_df, [(node, *distance) for node, distance in dijkstra(edges, 0).items()]
    )


def test_cell_travel_times(spark, tables_dir):
    durations = defaultdict(list)
    for _, src, dst, seconds in run_sql(tables_dir, MOVES_SQL + " AND seconds >= 1"):
        durations[src, dst].append(seconds)
    edges = [
        (*edge, median_low(values))
        for edge, values in durations.items()
        if len(values) >= 3
    ]
    cell_reach_sql = (
        "SELECT -count(DISTINCT subscriber), (x, y) FROM located GROUP BY 2"
    )
    _, origin = min(run_sql(tables_dir, cell_reach_sql))
    expected = [
        (*cell, *distance) for cell, distance in dijkstra(edges, origin).items()
    ]
    assert_rows(cell_travel_times(spark, tables_dir), expected)


@pytest.mark.parametrize(
    "start", [lambda node: node, lambda node: (node + 1) // 6], ids=["alone", "askew"]
)
def test_community_detection_finds_cliques_joined_by_bridges(spark, start):
    edges = [
        pair
        for offset in (0, 6, 12)
        for pair in combinations(range(offset, offset + 6), 2)
    ]
    edges += [(5, 6), (11, 12)]
    directed_edges = [
        (*endpoints, 1) for edge in edges for endpoints in (edge, edge[::-1])
    ]
    nodes = [
        (node, strength, start(node))
        for node, strength in Counter(e[0] for e in directed_edges).items()
    ]
    actual_df = find_communities(
        create_df(spark, directed_edges, "src int, dst int, weight bigint"),
        create_df(spark, nodes, "node int, strength bigint, community int"),
    )
    assert_rows(
        actual_df.select("node", "community"),
        [(node, node // 6 * 6) for node in range(18)],
    )


def test_districts_are_connected_and_neither_tiling_nor_merging_improves_modularity(
    spark, tables_dir
):
    subscriber_edges = {
        (sub_id, tuple(sorted(edge)))
        for sub_id, *edge, _ in run_sql(tables_dir, MOVES_SQL)
    }
    weights = Counter(edge for _, edge in subscriber_edges)
    actual = rows(mobility_districts(spark, tables_dir))
    district_by_cell = {row[:2]: row[3:] for row in actual}

    assert len(district_by_cell) == len(actual)
    for x, y, strength, *_ in actual:
        assert strength == sum(
            weight for edge, weight in weights.items() if (x, y) in edge
        )
    internal_edges = [
        (src, dst)
        for src, dst in weights
        if district_by_cell[src] == district_by_cell[dst]
    ]
    assert (
        components_of([*internal_edges, *zip(district_by_cell, district_by_cell)])
        == district_by_cell
    )
    score = modularity(weights, district_by_cell.get)
    assert score >= modularity(weights, lambda cell: (cell[0] // 16, cell[1] // 16))
    for target, source in combinations(set(district_by_cell.values()), 2):
        merged = {
            cell: target if label == source else label
            for cell, label in district_by_cell.items()
        }
        assert modularity(weights, merged.get) <= score + 1e-9
