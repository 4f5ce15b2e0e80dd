"""Absorption probabilities for a Markov chain built from observed transitions.

The probabilities of ending in the win state solve x = b + P x, where P is the transition matrix
between transient states and b holds the one-step win probabilities. Each step of fixed-point
iteration costs a join and an aggregation, and convergence is slow when walks are long. Two
techniques accelerate it. Chains of low-degree states, typical of pagination and crawlers, are
first shortcut by path doubling. Then, every few steps, the iterates are combined to minimize the
residual (reduced rank extrapolation; Eddy, 1979). Only a small matrix of their inner products is
collected to the driver.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, monotonically_increasing_id

from shopmart.operators.combine import union_all
from shopmart.operators.skew import adaptive_skew_join
from shopmart.sources.scratch import IterationCheckpointer, materialize

STEPS_PER_CYCLE = 5
# A state is low-degree (`is_thin`) if it leads to at most this many other transient states.
MAX_LOW_OUT_DEGREE = 4
# Path doubling stops once no low-degree state exceeds this probability of moving to another one.
LOW_DEGREE_SHARE = 0.75

# Ids of the two absorbing states.
_WIN, _LOSS = -1, -2
_MAX_STALLED_CYCLES = 50
# Vectors multiplied by P at each step: the residual and the survival (non-absorption) probability.
_ITERATED_COLUMNS = ("residual", "walking")


def compute_absorption_probabilities(
    transitions: DataFrame, tolerance: float
) -> DataFrame:
    """Return each `state` with its win probability (`chance`), guaranteed within `tolerance`.

    Each row of `transitions` holds the `count` of transitions from `state` to `target`. A null
    target means absorption, as a win if `wins` is true. The input must come from complete walks,
    so that every target is also a state and every state can reach an absorbing state.
    """
    transitions = transitions.filter("state is distinct from target")
    totals = transitions.groupBy("state").agg(F.sum("count").alias("weight"))
    states = materialize(totals.withColumn("id", monotonically_increasing_id()))
    absorbing_id_expr = f"if(wins, {_WIN}, {_LOSS})"
    edges = _shortcut_low_degree_states(
        transitions.join(
            states.selectExpr("state as target", "id as next_id"), "target", "left"
        )
        .join(states, "state")
        .selectExpr(
            "id", f"ifnull(next_id, {absorbing_id_expr}) as next_id", "count as share"
        )
    )
    win_edges = edges.filter(col("next_id") == _WIN)
    initial_vector = states.join(win_edges, "id", "left").selectExpr(
        "id",
        "weight",
        "0D as chance",
        "ifnull(share, 0D) as residual_0",
        "1D as walking_0",
    )
    solution = _iterate_until_converged(
        initial_vector, edges.filter("next_id >= 0"), tolerance
    )
    state_probabilities = solution.join(states.select("id", "state"), "id")
    return state_probabilities.selectExpr(
        "state", "least(greatest(chance, 0), 1) as chance"
    )


def _normalize_transitions(edges: DataFrame) -> DataFrame:
    """Normalize outgoing weights to sum to 1, dropping self-loops as they only delay absorption."""
    outgoing_edges = edges.filter("id != next_id")
    edge_weights = outgoing_edges.groupBy("id", "next_id").agg(
        F.sum("share").alias("share")
    )
    totals = edge_weights.groupBy("id").agg(
        F.sum("share").alias("total"),
        (count_if(col("next_id") >= 0) <= MAX_LOW_OUT_DEGREE).alias("is_thin"),
    )
    joined = adaptive_skew_join(edge_weights, totals, "id")
    return joined.selectExpr("id", "next_id", "share / total as share", "is_thin")


def _shortcut_low_degree_states(edges: DataFrame) -> DataFrame:
    """Replace edges between low-degree states with two-hop edges, preserving win probabilities.

    Each pass doubles the hops covered. Only low-degree states gain edges, keeping the graph sparse.
    """
    checkpointer = IterationCheckpointer()
    edges = checkpointer.store(_normalize_transitions(edges))
    while True:
        low_degree_edges = edges.filter("is_thin")
        next_hops = low_degree_edges.selectExpr(
            "id as next_id", "next_id as further_id", "share as further_share"
        )
        paths = low_degree_edges.join(next_hops, "next_id", "left")
        low_degree_shares = paths.groupBy("id").agg(
            expr("sum(share * further_share) as passed")
        )
        if low_degree_shares.filter(col("passed") > LOW_DEGREE_SHARE).isEmpty():
            return edges
        shortcuts = paths.selectExpr(
            "id",
            "ifnull(further_id, next_id) as next_id",
            "share * ifnull(further_share, 1) as share",
        )
        edges = checkpointer.store(
            edges.filter("not is_thin").unionByName(_normalize_transitions(shortcuts))
        )


def _iterate_until_converged(
    vector: DataFrame, edges: DataFrame, tolerance: float
) -> DataFrame:
    checkpointer = IterationCheckpointer()
    mean_steps_bound = np.inf
    best_error = np.inf
    best_cycle = 0
    for cycle in count(1):
        for step in range(STEPS_PER_CYCLE):
            vector = checkpointer.store(_with_next_power(vector, edges, step))
        vector = _extrapolate(vector)
        residual, survival_prob = vector.selectExpr(
            "max(abs(residual_0))", "max(walking_0)"
        ).first()
        if not residual:
            return vector
        # If a walk from any state survives k steps with probability at most `survival_prob`, its
        # mean length is at most k / (1 - survival_prob). Each step adds at most `residual` error.
        if survival_prob < 1:
            mean_steps_bound = min(
                mean_steps_bound, cycle * STEPS_PER_CYCLE / (1 - survival_prob)
            )
        error = residual * mean_steps_bound
        if error <= tolerance:
            return vector
        if error < best_error or mean_steps_bound == np.inf:
            best_error, best_cycle = error, cycle
        elif cycle - best_cycle >= _MAX_STALLED_CYCLES:
            raise ArithmeticError(f"the chances cannot be brought within {tolerance}")


def _with_next_power(vector: DataFrame, edges: DataFrame, power: int) -> DataFrame:
    """Add the `<name>_<power + 1>` columns by multiplying each `<name>_<power>` column by P."""
    target_values = vector.selectExpr(
        "id as next_id", *[f"{name}_{power}" for name in _ITERATED_COLUMNS]
    )
    products = edges.join(target_values, "next_id").selectExpr(
        "id",
        *[
            f"share * {name}_{power} as {name}_{power + 1}"
            for name in _ITERATED_COLUMNS
        ],
    )
    combined = union_all([vector, products])
    sums = [
        expr(f"coalesce(sum({name}), 0) as {name}") for name in combined.columns[1:]
    ]
    return combined.groupBy("id").agg(*sums)


def _extrapolate(vector: DataFrame) -> DataFrame:
    """Apply one cycle's fixed-point updates, plus a least-squares correction from its columns.

    Adding c * v to the probabilities, for a column v, subtracts c * (v - P v) from the residual.
    The residual norm, weighted by visit count, decreases in every cycle.
    """
    powers = [
        (name, power) for name in _ITERATED_COLUMNS for power in range(STEPS_PER_CYCLE)
    ]
    columns = [f"{name}_{power}" for name, power in powers]
    differences = [f"({name}_{power} - {name}_{power + 1})" for name, power in powers]
    residual = f"residual_{STEPS_PER_CYCLE}"
    gram = _compute_inner_products(vector, [*differences, residual])
    coefficients = _solve_least_squares(gram[:-1, :-1], gram[:-1, -1])

    def build_weighted_sum(terms: list[str]) -> str:
        return " + ".join(
            f"{c!r}D * {term}" for c, term in zip(coefficients, terms, strict=True)
        )

    return vector.selectExpr(
        "id",
        "weight",
        f"chance + {' + '.join(columns[:STEPS_PER_CYCLE])} + {build_weighted_sum(columns)} as chance",
        f"{residual} - ({build_weighted_sum(differences)}) as residual_0",
        f"walking_{STEPS_PER_CYCLE} as walking_0",
    )


def _compute_inner_products(vector: DataFrame, terms: list[str]) -> np.ndarray:
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = vector.selectExpr(
        *[f"sum(weight * {terms[a]} * {terms[b]})" for a, b in pairs]
    ).first()
    gram = np.zeros((len(terms), len(terms)))
    for (a, b), value in zip(pairs, sums, strict=True):
        gram[a, b] = gram[b, a] = value or 0.0
    return gram


def _solve_least_squares(gram: np.ndarray, target: np.ndarray) -> list[float]:
    """Solve normal equations whose columns may be badly scaled or linearly dependent."""
    scale = np.sqrt(np.diag(gram))
    scale = np.where(scale > 1e-9 * scale.max(), scale, np.inf)
    scaled = np.linalg.lstsq(
        gram / np.outer(scale, scale), target / scale, rcond=1e-12
    )[0]
    return (scaled / scale).tolist()
