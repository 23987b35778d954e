"""Graph algorithms over many graphs at once. ``edges`` has ``src``, ``dst`` and a graph key.

Every step is a distributed join. Static edges are partitioned once and cached, so only the other
side is shuffled. Each iteration chains some steps and then checkpoints to shared storage, so query
plans stay short and a lost executor costs at most one iteration.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from skyledger.errors import ConvergenceError
from skyledger.functions.expressions import named
from skyledger.operators.frames import cached
from skyledger.sources.scratch import IterationCheckpointer, materialize

_RANK_STEPS_PER_ITERATION = 8
_PATH_STEPS_PER_ITERATION = 3


def propagate_min_labels(
    labels: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
    expand_frontier: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Propagate ``labels`` until convergence and return the minimum ``value_cols`` for each key.

    ``expand_frontier`` maps labels to candidate labels for their neighbours. It receives only the
    labels that improved in the previous iteration, and iteration stops when there are none.
    """
    columns = [*key, *value_cols]
    checkpointer = IterationCheckpointer()
    candidates = labels.selectExpr(*columns, "true AS _is_offer")
    while True:
        best = checkpointer.store(_min_per_key(candidates, key, value_cols))
        frontier = best.filter("_improved").selectExpr(*columns)
        if frontier.isEmpty():
            return best.selectExpr(*columns)
        new_labels = expand_frontier(frontier).selectExpr(*columns, "true AS _is_offer")
        candidates = best.selectExpr(*columns, "false AS _is_offer").unionByName(
            new_labels
        )


def page_rank(
    edges: DataFrame,
    graph_key: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_steps: int = 1000,
) -> DataFrame:
    """Compute each ``node``'s ``out_weight`` and PageRank ``score``, weighting edges by ``weight``.

    Score that is not propagated along an edge is distributed uniformly, so each graph's scores sum
    to 1. They are proportional to the fixed point of ``mass = 1 + damping * incoming mass``, which
    avoids a graph-wide sum per step. Each iteration starts from an extrapolation of the previous
    one's steps, which roughly halves the steps needed. Raises ``ConvergenceError`` unless every
    score is guaranteed to be within the relative ``tolerance`` after ``max_steps``.
    """
    node_key = [*graph_key, "node"]
    edges = materialize(edges)
    nodes = (
        edges.selectExpr(*graph_key, "stack(2, src, weight, dst, 0L) AS (node, weight)")
        .groupBy(*node_key)
        .agg(*named(out_weight="sum(weight)"))
    )
    # Each node gets a self-loop with a null share, which carries its earlier masses forward.
    transitions = (
        edges.withColumnRenamed("src", "node")
        .join(nodes, node_key)
        .selectExpr(*node_key, "dst", f"{damping}D * weight / out_weight AS share")
        .unionByName(
            nodes.selectExpr(*node_key, "node AS dst"), allowMissingColumns=True
        )
    )
    mass_cols = [f"mass_{step}" for step in range(_RANK_STEPS_PER_ITERATION + 1)]
    checkpointer = IterationCheckpointer()
    state = nodes
    initial_mass = "1D"
    with cached(transitions.repartition(*node_key)) as transitions:
        for _ in range(math.ceil(max_steps / _RANK_STEPS_PER_ITERATION)):
            state = state.selectExpr(*node_key, f"{initial_mass} AS {mass_cols[0]}")
            for step in range(1, len(mass_cols)):
                agg_exprs = {
                    column: f"sum(nvl2(share, 0D, {column}))"
                    for column in mass_cols[:step]
                }
                agg_exprs[mass_cols[step]] = (
                    f"1 + sum(nvl(share, 0D) * {mass_cols[step - 1]})"
                )
                contributions = transitions.join(state.hint("shuffle_hash"), node_key)
                state = contributions.groupBy(*graph_key, *named(node="dst")).agg(
                    *named(**agg_exprs)
                )
            state = checkpointer.store(state)
            max_delta, initial_mass = _extrapolate(state, mass_cols)
            if 2 * max_delta <= tolerance:
                break
        else:
            raise ConvergenceError(f"PageRank is still moving after {max_steps} steps")
    totals = state.groupBy(*graph_key).agg(*named(total=f"sum({mass_cols[-1]})"))
    ranked = nodes.join(state, node_key).join(totals, list(graph_key))
    return ranked.selectExpr(
        *node_key, "out_weight", f"{mass_cols[-1]} / total AS score"
    )


def connected_components(edges: DataFrame, graph_key: Sequence[str] = ()) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``: the smallest reachable node.

    Edges are treated as undirected. In each iteration a node takes its smallest neighbour as its
    parent, other edges are rewired to the parents of their endpoints, and edges to a parent are
    shortcut to the grandparent (Liu and Tarjan, 2019). Path lengths roughly halve until every
    component is a star. Both sides of each join are materialized, which lets Spark split the
    skewed key of a giant component.
    """
    edge_checkpointer = IterationCheckpointer()
    node_checkpointer = IterationCheckpointer()
    while True:
        undirected_edges = edge_checkpointer.store(
            edges.filter("src <> dst")
            .selectExpr(
                *graph_key, "greatest(src, dst) AS high", "least(src, dst) AS low"
            )
            .distinct()
        )
        endpoints = undirected_edges.selectExpr(
            *graph_key, "explode(array(high, low)) AS node", "low"
        )
        nodes = node_checkpointer.store(
            endpoints.groupBy(*graph_key, "node").agg(
                *named(parent="min(low)", in_star="min(low) = max(low)")
            )
        )
        if nodes.filter("NOT in_star").isEmpty():
            return nodes.selectExpr(*graph_key, "node", "parent AS component")
        for endpoint in ("high", "low"):
            parents = nodes.selectExpr(
                *graph_key, f"node AS {endpoint}", f"parent AS {endpoint}_parent"
            )
            undirected_edges = undirected_edges.join(parents, [*graph_key, endpoint])
        edges = undirected_edges.selectExpr(
            *graph_key,
            "if(low = high_parent, high, high_parent) AS src",
            "low_parent AS dst",
        )


def shortest_paths(edges: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    """Find the minimum ``hops`` and ``length`` from each ``src`` to every other reachable ``dst``.

    The two may come from different paths. Edges must have a positive ``length``. Each step extends
    the paths that improved in the previous step, and retains all paths via zero-length self-loops.
    """
    dst_key = [*graph_key, "dst"]
    edges = materialize(edges.filter("src <> dst"))
    out_edges = edges.selectExpr(
        *graph_key, "src AS dst", "dst AS next", "length AS added"
    )
    self_loops = edges.selectExpr(*dst_key, "dst AS next", "0D AS added").distinct()
    checkpointer = IterationCheckpointer()
    best = edges.selectExpr(
        *graph_key, "src", "dst", "1 AS hops", "length", "true AS _improved"
    )
    with cached(out_edges.unionByName(self_loops).repartition(*dst_key)) as transitions:
        while not best.filter("_improved").isEmpty():
            for _ in range(_PATH_STEPS_PER_ITERATION):
                paths = best.join(transitions, dst_key).filter(
                    "next = dst OR (_improved AND next <> src)"
                )
                candidates = paths.selectExpr(
                    *graph_key,
                    "src",
                    "next <> dst AS _is_offer",
                    "hops + int(next <> dst) AS hops",
                    "length + added AS length",
                    "next AS dst",
                )
                best = _min_per_key(
                    candidates, [*graph_key, "src", "dst"], ["hops", "length"]
                )
            best = checkpointer.store(best)
    return best.drop("_improved")


def _extrapolate(state: DataFrame, mass_cols: Sequence[str]) -> tuple[float, str]:
    """Return the last step's largest absolute change and SQL for the extrapolated mass.

    Reduced-rank extrapolation finds the combination of ``mass_cols`` that minimizes the residual.
    Only the weighted inner products of the deltas are collected to the driver.
    """
    deltas = [
        f"({after} - {before})" for before, after in zip(mass_cols, mass_cols[1:])
    ]
    upper_indices = np.triu_indices(len(deltas))
    scale = f"greatest({mass_cols[-1]}, 1)"
    product_exprs = [
        f"sum({deltas[i]} * {deltas[j]} / {scale})" for i, j in zip(*upper_indices)
    ]
    [(max_delta, *inner_products)] = state.selectExpr(
        f"max(abs{deltas[-1]})", *product_exprs
    ).collect()
    if not max_delta:
        return 0.0, mass_cols[-1]
    gram_matrix = np.zeros((len(deltas), len(deltas)))
    gram_matrix[upper_indices] = gram_matrix.T[upper_indices] = inner_products
    weights = np.linalg.solve(
        gram_matrix * (1 + 1e-12 * np.eye(len(deltas))), np.ones(len(deltas))
    )
    terms = zip((weights / weights.sum()).tolist(), mass_cols[1:])
    return max_delta, " + ".join(f"{weight!r}D * {column}" for weight, column in terms)


def _min_per_key(
    candidates: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return each key's minimum values, with ``_improved`` set if a new candidate lowered any."""
    min_exprs = {column: f"min({column})" for column in value_cols}
    improved = " OR ".join(
        f"NOT (min({c}) <=> min(if(_is_offer, NULL, {c})))" for c in value_cols
    )
    return candidates.groupBy(*key).agg(*named(**min_exprs, _improved=improved))
