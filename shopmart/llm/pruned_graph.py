"""Robust pruning and range search on a flat proximity graph over one block of unit vectors.

See Subramanya et al., "DiskANN" (2019). Adjacency lists are stored as a matrix with one row per
node, padded with the node's own index.
"""

from __future__ import annotations

import numpy as np

from shopmart.llm.arrays import find_run_offsets
from shopmart.llm.vectors import Pairs, chunks, paired_dot_products

# (alpha, max degree) for each pruning pass. With alpha = 1, a node keeps an edge leading closer to
# any other node, so greedy search avoids local minima. The relaxed pass adds shortcut edges.
PRUNING_PASSES = ((1.0, 48), (1.2, 6))
BEAM_WIDTH = 8


def robust_prune(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pruned graph's edges as (sources, targets), sorted by source.

    Each node repeatedly links to its nearest candidate and prunes all candidates that are alpha
    times closer to that neighbour than to the node. The initial candidate set is the whole block.
    """
    sq_distances = np.maximum(2 - 2 * units @ units.T, 0)
    has_edge = np.zeros(sq_distances.shape, bool)
    for alpha, max_degree in PRUNING_PASSES:
        scaled_distances = sq_distances * np.float32(alpha**2)
        for chunk in chunks(len(units), 64):
            nodes = np.arange(chunk.start, chunk.stop)
            distances = sq_distances[chunk]
            # Closer candidates have higher priority; 0 marks a removed candidate.
            priority = 5 - distances
            priority[np.arange(len(nodes)), nodes] = 0
            for _ in range(max_degree):
                rows = np.arange(len(nodes))
                nearest = priority.argmax(axis=1)
                has_candidate = priority[rows, nearest] > 0
                priority[rows, nearest] = 0
                if not has_candidate.all():
                    nodes = nodes[has_candidate]
                    nearest = nearest[has_candidate]
                    distances = distances[has_candidate]
                    priority = priority[has_candidate]
                has_edge[nodes, nearest] = True
                priority *= scaled_distances[nearest] >= distances
    return np.nonzero(has_edge)


def medoid(units: np.ndarray) -> int:
    return int((units @ units.mean(axis=0)).argmax())


def greedy_search(
    units: np.ndarray, adjacency: np.ndarray, entry_point: int, queries: np.ndarray
) -> np.ndarray:
    """Run best-first search from `entry_point` and return the final beam for each query."""
    beam = np.full((len(queries), BEAM_WIDTH), entry_point)
    beam_scores = np.full(beam.shape, -np.inf, np.float32)
    beam_scores[:, 0] = queries @ units[entry_point]
    unexpanded = np.isfinite(beam_scores)
    visited = np.zeros((len(queries), len(units)), bool)
    visited[:, entry_point] = True
    while len(active := np.flatnonzero(unexpanded.any(axis=1))):
        best = unexpanded[active].argmax(axis=1)
        unexpanded[active, best] = False
        neighbours = adjacency[beam[active, best]]
        is_new = ~visited[active[:, None], neighbours]
        visited[active[:, None], neighbours] = True
        scores = np.full(neighbours.shape, -np.inf, np.float32)
        scores[is_new] = paired_dot_products(
            queries, units, (active[np.nonzero(is_new)[0]], neighbours[is_new])
        )
        order = np.argsort(-np.hstack([beam_scores[active], scores]), axis=1)[
            :, :BEAM_WIDTH
        ]
        for state, new_values in (
            (beam, neighbours),
            (beam_scores, scores),
            (unexpanded, is_new),
        ):
            state[active] = np.take_along_axis(
                np.hstack([state[active], new_values]), order, axis=1
            )
    return beam


def find_similar_edges(
    units: np.ndarray, adjacency: np.ndarray, min_similarity: float
) -> Pairs:
    """Return (sources, targets) of edges with cosine >= `min_similarity`, sorted by source."""
    source, slot = np.nonzero(adjacency != np.arange(len(units))[:, None])
    target = adjacency[source, slot]
    is_similar = paired_dot_products(units, units, (source, target)) >= min_similarity
    return source[is_similar], target[is_similar]


def expand_range(
    units: np.ndarray,
    adjacency: np.ndarray,
    reversible_edges: Pairs,
    seeds: np.ndarray,
    queries: np.ndarray,
    min_similarity: float,
) -> Pairs:
    """Return the (query, node) pairs reachable from `seeds` without falling below `min_similarity`.

    `reversible_edges` are also traversed backwards, because many near-duplicates may point to one
    original, whose bounded out-degree lets it point back to only a few of them.
    """
    run_starts = find_run_offsets(reversible_edges[0])[:-1]
    visited = np.zeros((len(queries), len(units)), bool)
    in_range = visited.copy()
    discovered = visited.copy()
    np.put_along_axis(discovered, seeds, True, axis=1)
    while len((frontier := np.nonzero(discovered & ~visited))[0]):
        visited |= discovered
        is_similar = paired_dot_products(queries, units, frontier) >= min_similarity
        query_idx = frontier[0][is_similar]
        node_idx = frontier[1][is_similar]
        in_range[query_idx, node_idx] = True
        for chunk in chunks(len(node_idx), 8192):
            discovered[query_idx[chunk, None], adjacency[node_idx[chunk]]] = True
        has_target_in_range = np.logical_or.reduceat(
            in_range[:, reversible_edges[1]], run_starts, axis=1
        )
        discovered[:, reversible_edges[0][run_starts]] |= has_target_in_range
    return np.nonzero(in_range)
