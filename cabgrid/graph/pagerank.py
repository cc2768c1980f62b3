"""PageRank of grid cells: the stationary distribution of a random walk over trips.

PageRank is proportional to the solution of x = 1 + A x, where A holds the edge transition
probabilities. Plain iteration converges slowly when most trips stay within their district. So
every few steps, the iterates are combined to cancel the slowest-decaying error terms (reduced rank
extrapolation; Sidi, 2008), which needs about a third as many passes over the edges.
"""

from collections.abc import Sequence
from itertools import pairwise, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cabgrid.functions.cells import cell_name
from cabgrid.functions.numbers import double_sql
from cabgrid.graph.links import join_source_values, build_route_edges, with_self_loops
from cabgrid.sources.scratch import checkpoint, temporary_table

STEPS_PER_CYCLE = 6
# Per-cycle columns: a cell's initial score, its score after each step, and the deltas between them.
_SCORES = [f"score_{step}" for step in range(STEPS_PER_CYCLE + 1)]
_SCORE_DELTAS = [f"({after} - {before})" for before, after in pairwise(_SCORES)]
# Keeps the extrapolation weights finite when the deltas are linearly dependent, as in a very small graph.
_RIDGE = 1e-14


def rank_cells(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the PageRank `score` of each `cell`, with a relative error of at most `tolerance`.

    When no score changes by more than e in a step, the relative error is at most e, or 2e / (1 - e)
    after normalising. The iteration runs until that bound meets the tolerance.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must be below 1 and the tolerance above 0")
    prob_sql = f"{double_sql(damping)} * weight / greatest(sum(weight) OVER (PARTITION BY source), 1)"
    transitions = with_self_loops(build_route_edges(trips)).selectExpr(
        "source", "target", f"{prob_sql} AS chance"
    )

    with temporary_table(transitions) as edges:
        scores = edges.filter("source = target").selectExpr(
            "source AS node", "1D AS score"
        )
        num_nodes = scores.count()
        while True:
            scores, max_delta, total = _extrapolate_scores(
                _run_cycle(edges, scores, num_nodes)
            )
            if max_delta <= tolerance / (2 + tolerance):
                return scores.select(
                    cell_name("node").alias("cell"),
                    (scores.score / total).alias("score"),
                )


def _run_cycle(edges: DataFrame, scores: DataFrame, num_nodes: int) -> DataFrame:
    """Run one cycle and return each node's score at every step. Self-loops propagate the earlier scores."""
    iterates = scores.toDF("node", _SCORES[0])
    for step, (prev_col, next_col) in enumerate(pairwise(_SCORES), start=1):
        prev_scores = (
            expr(f"sum({name}) FILTER (WHERE source = target) AS {name}")
            for name in _SCORES[:step]
        )
        iterates = (
            join_source_values(edges, iterates, num_nodes)
            .groupBy(expr("target AS node"))
            .agg(*prev_scores, expr(f"1 + sum({prev_col} * chance) AS {next_col}"))
        )
    return checkpoint(iterates)


def _extrapolate_scores(iterates: DataFrame) -> tuple[DataFrame, float, float]:
    """Return the updated scores, their maximum absolute delta and their sum.

    The extrapolation is used only if its L1 residual is smaller than that of the last plain step, so the
    iteration converges at least as fast as without it.
    """
    weight_sets = [np.eye(STEPS_PER_CYCLE)[-1], _extrapolation_weights(iterates)]
    candidates = [
        (_weighted_sum_sql(w, _SCORE_DELTAS), _weighted_sum_sql(w, _SCORES[1:]))
        for w in weight_sets
    ]
    metric_exprs = (
        f"array(sum(abs({delta})), max(abs({delta})), sum({score}))"
        for delta, score in candidates
    )
    metrics = iterates.selectExpr(*metric_exprs).first()
    (_, max_delta, total), (_, score) = min(zip(metrics, candidates))
    return (
        iterates.selectExpr("node", f"{score} AS score"),
        max_delta or 0.0,
        total or 1.0,
    )


def _extrapolation_weights(iterates: DataFrame) -> np.ndarray:
    """Solve for the weights, summing to 1, that minimise the L2 norm of the combined score deltas."""
    sums = iterates.selectExpr(
        *(f"coalesce(sum({a} * {b}), 0)" for a, b in product(_SCORE_DELTAS, repeat=2))
    ).first()
    gram_matrix = np.reshape(sums, (STEPS_PER_CYCLE, STEPS_PER_CYCLE))
    regularised = gram_matrix / (gram_matrix.trace() or 1) + _RIDGE * np.eye(
        STEPS_PER_CYCLE
    )
    weights = np.linalg.solve(regularised, np.ones(STEPS_PER_CYCLE))
    return weights / weights.sum()


def _weighted_sum_sql(weights: np.ndarray, terms: Sequence[str]) -> str:
    return " + ".join(
        f"{double_sql(weight)} * {term}" for weight, term in zip(weights, terms)
    )
