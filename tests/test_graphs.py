"""Test graph algorithms against dense-matrix reference implementations."""

import numpy as np
import pandas as pd
import pytest

from skyledger.errors import ConvergenceError
from skyledger.network.structure import airport_importance, shortest_itineraries
from skyledger.operators import graphs
from tests.comparison import run_statement

# Network 1 has a cycle, a dangling node and a two-hop path shorter than the direct edge.
# Network 2 has two connected components.
LINKS = pd.DataFrame(
    [
        (1, "A", "B", 1),
        (1, "B", "C", 2),
        (1, "C", "A", 1),
        (1, "A", "C", 9),
        (1, "C", "D", 4),
        (2, "E", "D", 1),
        (2, "D", "F", 3),
        (2, "A", "F", 1),
        (2, "Y", "X", 5),
    ],
    columns=["net", "src", "dst", "weight"],
)


def adjacency(edges, fill_value):
    nodes = sorted({*edges["src"], *edges["dst"]})
    matrix = edges.pivot(index="src", columns="dst", values="weight")
    return nodes, matrix.reindex(index=nodes, columns=nodes).fillna(
        fill_value
    ).to_numpy(float)


def exact_page_rank(all_edges, damping=0.85):
    scores = {}
    for net, edges in all_edges.groupby("net"):
        nodes, weights = adjacency(edges, 0)
        weights[weights.sum(axis=1) == 0] = 1
        transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
        teleport = np.full(len(nodes), (1 - damping) / len(nodes))
        solution = np.linalg.solve(
            np.eye(len(nodes)) - damping * transition_matrix, teleport
        )
        scores |= {(net, node): score for node, score in zip(nodes, solution)}
    return scores


def floyd_warshall(all_edges):
    lengths = {}
    for net, edges in all_edges.groupby("net"):
        nodes, dist = adjacency(edges, np.inf)
        for via in range(len(nodes)):
            dist = np.minimum(dist, dist[:, [via]] + dist[[via], :])
        reachable_pairs = zip(*np.nonzero(np.isfinite(dist)))
        lengths |= {
            (net, nodes[i], nodes[j]): dist[i, j] for i, j in reachable_pairs if i != j
        }
    return lengths


def assert_shortest(paths, edges):
    assert {row[:3]: row[3] for row in paths} == floyd_warshall(edges.assign(weight=1))
    assert {row[:3]: row[4] for row in paths} == pytest.approx(floyd_warshall(edges))
    assert len(paths) == len({row[:3] for row in paths})


def test_page_rank_converges_to_exact_solution(spark):
    ranks = graphs.page_rank(spark.createDataFrame(LINKS), ["net"])
    scores = {(row.net, row.node): row.score for row in ranks.collect()}
    assert scores == pytest.approx(exact_page_rank(LINKS), rel=1e-9)


def test_page_rank_raises_if_not_converged(spark):
    with pytest.raises(ConvergenceError):
        graphs.page_rank(spark.createDataFrame(LINKS), ["net"], max_steps=6)


def test_components_ignore_direction(spark):
    labels = graphs.connected_components(
        spark.createDataFrame(LINKS), ["net"]
    ).collect()
    expected = [(1, node, "A") for node in "ABCD"] + [(2, node, "A") for node in "ADEF"]
    assert sorted(labels) == [*expected, (2, "X", "X"), (2, "Y", "X")]


def test_shortest_paths_minimize_hops_and_length_independently(spark):
    edges = spark.createDataFrame(LINKS).selectExpr(
        "net", "src", "dst", "double(weight) length"
    )
    assert_shortest(graphs.shortest_paths(edges, ["net"]).collect(), LINKS)


def test_graph_traversal_has_no_depth_limit(spark):
    nodes = [f"{i * 37 % 300:03d}" for i in range(300)]
    chain = pd.DataFrame({"net": 1, "src": nodes[:-1], "dst": nodes[1:], "weight": 2.0})
    edges = spark.createDataFrame(chain).withColumnRenamed("weight", "length")
    labels = graphs.connected_components(edges, ["net"]).collect()
    assert [row.component for row in labels] == ["000"] * 300
    assert_shortest(graphs.shortest_paths(edges, ["net"]).collect(), chain)


@pytest.fixture(scope="module")
def network_flights(awkward_dir):
    flights = run_statement("network_flights", awkward_dir)
    columns = {
        "flight_year": "net",
        "origin": "src",
        "dest": "dst",
        "crs_elapsed_time": "weight",
    }
    return flights.select(list(columns)).to_pandas().rename(columns=columns)


def test_airport_importance(spark, awkward_dir, network_flights):
    edges = (
        network_flights.groupby(["net", "src", "dst"]).size().reset_index(name="weight")
    )
    ranked = airport_importance(spark, awkward_dir).collect()
    assert {row[:2]: row.score for row in ranked} == pytest.approx(
        exact_page_rank(edges), rel=1e-9
    )
    departures = edges.groupby(["net", "src"])["weight"].sum().to_dict()
    assert {row[:2]: row.departures for row in ranked if row.departures} == departures


def test_shortest_itineraries(spark, awkward_dir, network_flights):
    flights_with_duration = network_flights.query("weight > 0")
    edges = flights_with_duration.groupby(["net", "src", "dst"], as_index=False).mean()
    assert_shortest(shortest_itineraries(spark, awkward_dir).collect(), edges)
