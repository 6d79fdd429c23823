import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import count

from aeromart.network import queries
from aeromart.operators.graph import connected_components, shortest_path_costs, pagerank
from tests.support import collect_sorted_rows, settings, sql_rows


def exact_pagerank(edges, damping=0.85):
    """Solve for the stationary distribution of the full PageRank transition matrix."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[node_index[source], node_index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 1 - damping) / len(nodes)
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


def l1_error(scores, edges):
    expected = exact_pagerank(edges)
    assert scores.keys() == expected.keys()
    return sum(abs(scores[node] - expected[node]) for node in expected)


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(1, 2, 1)],
        [(0, spoke, spoke) for spoke in range(1, 30)]
        + [(spoke, 0, 1) for spoke in range(1, 25)]
        + [(-1, -2, 3)],
        [(node, (node + 1) % 23, 1) for node in range(23)] + [(50, 0, 1)],
    ],
    ids=["empty", "dead end", "hub and island", "one-way ring"],
)
def test_pagerank_converges_to_exact_solution(spark, edges):
    scores = pagerank(
        spark.createDataFrame(edges, "src long, dst long, weight long"), tolerance=1e-6
    )
    assert l1_error(dict(collect_sorted_rows(scores)), edges) <= 1e-6


def test_airport_importance_matches_exact_pagerank(spark, awkward_dir):
    routes_sql = (
        "SELECT from_airport, to_airport, count(*) FROM loaded_flight GROUP BY ALL"
    )
    edges = [
        route for route in sql_rows(awkward_dir, routes_sql) if route[0] != route[1]
    ]
    result = collect_sorted_rows(queries.airport_importance(spark, awkward_dir))
    assert l1_error({airport: score for airport, _, score in result}, edges) <= 1e-9
    for airport, departures, _ in result:
        assert departures == sum(
            flights for origin, _, flights in edges if origin == airport
        )


def test_connected_components_ignores_edge_direction_on_long_chains(spark):
    rng = random.Random(3)
    chain = [
        tuple(rng.sample([node, node + 1], 2)) for node in range(400) if node != 250
    ]
    star = [(1000, 1000 + spoke) for spoke in range(100)]
    edges = spark.createDataFrame(chain + star + star, "src long, dst long")
    nodes = spark.createDataFrame(
        [(node,) for node in (*range(401), *range(1000, 1100), -5)], "node long"
    )
    labels = dict(collect_sorted_rows(connected_components(nodes, edges)))
    expected_components = [range(251), range(251, 401), range(1000, 1100), [-5]]
    assert all(
        len({labels[node] for node in component}) == 1
        for component in expected_components
    )
    assert sorted(Counter(labels.values()).values()) == [1, 100, 150, 251]


def test_connected_components_handles_skewed_graph_without_broadcast(spark):
    spokes = spark.range(1, 100_000).selectExpr("0L AS src", "id AS dst")
    pairs = spark.range(100_000, 102_000, 2).selectExpr("id AS src", "id + 1 AS dst")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        labels = connected_components(
            spark.range(102_003).toDF("node"), spokes.union(pairs)
        )
    sizes = labels.groupBy("component").agg(count("*").alias("size"))
    assert collect_sorted_rows(sizes.groupBy("size").count()) == [
        (1, 3),
        (2, 1000),
        (100_000, 1),
    ]


def test_shortest_paths_prefer_cheaper_indirect_route_and_terminate_on_cycles(spark):
    weighted_edges = [
        (0, 3, 10),
        (0, 1, 1),
        (1, 2, 1),
        (2, 3, 1),
        (3, 4, 0),
        (4, 0, 0),
        (8, 9, 1),
    ]
    edges = spark.createDataFrame(weighted_edges, "node int, to int, toll int")
    start = spark.createDataFrame([(0, 0)], "node int, cost int")

    def expand(frontier):
        return frontier.join(edges, "node").selectExpr(
            "to AS node", "cost + toll AS cost"
        )

    assert collect_sorted_rows(
        shortest_path_costs(start, expand, ["node"], "cost")
    ) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]
