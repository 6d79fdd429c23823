"""Graph algorithms implemented as iterative joins over an edge table with ``src`` and ``dst`` columns.

Each runs to convergence rather than for a fixed number of iterations. Every iteration is materialized to
shared scratch storage, which truncates the query plan and lets the job survive executor loss.
"""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from aeromart.operators.joins import salted_join
from aeromart.storage.scratch import materialize, materialize_with_metrics

STEPS_PER_PASS = 8


def shortest_path_costs(
    sources: DataFrame,
    expand: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    cost: str,
) -> DataFrame:
    """Return the minimum ``cost`` of reaching each ``key`` from the rows of ``sources``.

    ``expand`` maps rows to their one-hop successors and must not decrease the cost. It receives only the
    frontier: the rows whose cost improved in the previous iteration.
    """
    best_costs = frontier = sources.select(*key, cost)
    while True:
        candidates = expand(frontier).select(*key, cost)
        merged = (
            best_costs.withColumn("known", col(cost))
            .unionByName(candidates, allowMissingColumns=True)
            .groupBy(*key)
            .agg(
                F.min(cost).alias(cost),
                (~F.min(cost).eqNullSafe(F.min("known"))).alias("improved"),
            )
        )
        merged, metrics = materialize_with_metrics(
            merged, improved=count_if("improved")
        )
        best_costs = merged.drop("improved")
        frontier = merged.filter("improved").drop("improved")
        if not metrics["improved"]:
            return best_costs


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour with the
    lowest random priority. The graph shrinks by a constant factor per iteration, even along chains and around hubs.

    Labels are then propagated from the last iteration back to the first. Each join is only as large as its
    iteration and is keyed on that iteration's representatives, so a giant component never becomes one hot key.
    """
    both_directions = array(
        struct("src", "dst"), struct(col("dst").alias("src"), col("src").alias("dst"))
    )
    edges = edges.select(inline(both_directions))
    contractions = [nodes.select(col("node").alias("src"), col("node").alias("leader"))]
    for iteration in count():
        edges, metrics = materialize_with_metrics(
            edges.filter("src != dst").distinct(), remaining=F.count("*")
        )
        if not metrics["remaining"]:
            break
        min_priority = F.min(
            least(
                _random_priority("src", iteration), _random_priority("dst", iteration)
            )
        )
        representatives = materialize(
            edges.groupBy("src").agg(min_priority["node"].alias("leader"))
        )
        contractions.append(representatives)
        edges = _contract_nodes(
            representatives,
            _contract_nodes(representatives, edges, "src", "dst"),
            "dst",
            "src",
        )
    labels = contractions.pop()
    for representatives in reversed(contractions):
        labels = materialize(
            _contract_nodes(
                labels, representatives.toDF("node", "component"), "component", "node"
            )
        )
    return labels.toDF("node", "component")


def _random_priority(node: str, seed: int) -> Column:
    return struct(xxhash64(lit(seed), node).alias("lot"), col(node).alias("node"))


def _contract_nodes(
    representatives: DataFrame, rows: DataFrame, column: str, salt_column: str
) -> DataFrame:
    """Replace each node in ``column`` with its representative, salting hot keys by ``salt_column``."""
    joined = salted_join(
        rows, representatives.toDF(column, "leader"), column, salt_column, "left"
    )
    return joined.withColumn(column, coalesce("leader", column)).select(*rows.columns)


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``. Edges must be distinct and have a positive ``weight``.

    Scores sum to 1, with an L1 error of at most ``tolerance``. Teleportation is uniform, including from dangling
    nodes, so the scores are the normalized solution of ``x = 1 + damping * inflow(x)``.

    Plain fixed-point iteration converges slowly on hub-and-spoke networks. Each pass therefore runs several
    steps and continues from their best linear combination (reduced rank extrapolation), as long as that
    beats the guaranteed convergence rate of plain iteration.
    """
    transitions = _build_transition_edges(edges, damping)
    scores = transitions.filter("own").select(
        col("src").alias("node"), lit(1.0).alias("x0")
    )
    iterates = [col(f"x{step}") for step in range(STEPS_PER_PASS + 1)]
    deltas = [after - before for before, after in zip(iterates, iterates[1:])]
    pairs = list(combinations_with_replacement(range(STEPS_PER_PASS), 2))
    residuals: list[float] = []
    while True:
        for step in range(STEPS_PER_PASS):
            scores = _pagerank_step(scores, transitions, step)
        scores, metrics = materialize_with_metrics(
            scores,
            total=F.sum(iterates[-1]),
            move=F.sum(F.abs(deltas[-1])),
            products=array(*(F.sum(deltas[i] * deltas[j]) for i, j in pairs)),
        )
        total = metrics["total"]
        residual = metrics["move"]
        if total is None or 2 * residual * damping / (1 - damping) <= tolerance * total:
            return scores.select("node", (iterates[-1] / lit(total)).alias("score"))
        residuals.append(residual)
        next_score = iterates[-1]
        if all(
            norm <= residuals[0] * damping ** (STEPS_PER_PASS * n)
            for n, norm in enumerate(residuals)
        ):
            weights = _extrapolation_weights(dict(zip(pairs, metrics["products"])))
            next_score = sum(
                weight * iterate for weight, iterate in zip(weights, iterates[1:])
            )
        scores = scores.select("node", next_score.alias("x0"))


def _build_transition_edges(edges: DataFrame, damping: float) -> DataFrame:
    """Return edges with their damped transition probability (``share``), plus a self-loop (``own``) per node."""
    outflow = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    normalized_edges = edges.join(outflow, "src").select(
        "src", "dst", damping * col("weight") / col("outflow")
    )
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    transitions = normalized_edges.union(nodes.select("node", "node", lit(0.0))).toDF(
        "src", "dst", "share"
    )
    return materialize(transitions.withColumn("own", col("share") == 0))


def _pagerank_step(scores: DataFrame, transitions: DataFrame, step: int) -> DataFrame:
    """Add the next score column, preserving the previous ones through each node's self-loop."""
    previous_scores = [
        F.max(when(col("own"), col(name))).alias(name) for name in scores.columns[1:]
    ]
    inflow = F.sum(col("share") * col(f"x{step}"))
    # The aggregation leaves scores partitioned by node, so with this join each step needs only one shuffle.
    contributions = transitions.join(
        scores.withColumnRenamed("node", "src").hint("shuffle_hash"), "src"
    )
    return contributions.groupBy(col("dst").alias("node")).agg(
        *previous_scores, (1 + inflow).alias(f"x{step + 1}")
    )


def _extrapolation_weights(dot_products: dict[tuple[int, int], float]) -> list[float]:
    """Return weights summing to 1 that minimize the norm of the combined score deltas, given their dot products."""
    gram = np.zeros((STEPS_PER_PASS, STEPS_PER_PASS))
    for (i, j), product in dot_products.items():
        gram[i, j] = gram[j, i] = product
    ridge = 1e-14 * np.trace(gram) * np.eye(STEPS_PER_PASS)
    weights = np.linalg.solve(gram + ridge, np.ones(STEPS_PER_PASS))
    return (weights / weights.sum()).tolist()
