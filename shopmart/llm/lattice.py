"""The SentencePiece segmentation lattice and sampling algorithms over it.

A segmentation's probability is proportional to the product of its pieces' weights. Each text is
first split wherever no piece can span two adjacent bytes. The resulting chunks ("stretches") are
independent, so a batch of texts needs only one small lattice per distinct chunk.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from shopmart.llm.arrays import (
    splitmix64,
    to_numpy,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    find_run_offsets,
)
from shopmart.llm.words import from_bytes, to_bytes

# Sentinel target for an edge that reaches the end of its chunk.
_DONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """Each piece's bytes, log weight and whether it can match text, indexed by piece id."""

    surfaces: tuple[bytes, ...]
    log_weights: np.ndarray
    matchable: np.ndarray
    byte_pieces: np.ndarray
    prefix: str


class PieceTrie:
    """Byte-level transition table of matchable pieces. State 0 is the dead state, 1 the root."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        pieces = {
            vocabulary.surfaces[idx]: idx
            for idx in np.flatnonzero(vocabulary.matchable)
        }
        prefixes = sorted(
            {piece[:size] for piece in pieces for size in range(len(piece) + 1)}
        )
        state_ids = {prefix: state_id for state_id, prefix in enumerate(prefixes, 1)}
        self.piece = np.array([-1, *(pieces.get(prefix, -1) for prefix in prefixes)])
        self.following = np.zeros(
            len(self.piece) << 8, np.min_scalar_type(len(self.piece))
        )
        transitions = [
            state_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]
        ]
        self.following[transitions] = np.arange(2, len(self.piece))
        self.spans_pair = np.zeros(1 << 16, bool)
        self.spans_pair[
            [prefix[-2] << 8 | prefix[-1] for prefix in prefixes if len(prefix) > 1]
        ] = True


class Lattice:
    """Segmentation lattice with a node per byte of each distinct chunk and an edge per piece match.

    Each edge stores its exact probability conditional on its source node, so a random walk samples
    a segmentation.
    """

    def __init__(self, trie: PieceTrie, texts: pa.Array) -> None:
        data, text_offsets = to_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~trie.spans_pair.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = from_bytes(data, boundaries).cast(pa.binary()).dictionary_encode()
        node_bytes, node_offsets = to_bytes(chunks.dictionary)
        self.stretch_offsets = np.searchsorted(boundaries, text_offsets)
        self._entry = node_offsets[to_numpy(chunks.indices)]

        remaining = np.repeat(node_offsets[1:], np.diff(node_offsets)) - np.arange(
            len(node_bytes)
        )
        self.source, size, self.piece = _match_pieces(trie, node_bytes, remaining)
        self.target = np.where(
            size == remaining[self.source], _DONE, self.source + size
        )
        self.first_edge = sizes_to_offsets(
            np.bincount(self.source, minlength=len(node_bytes))
        )
        self.log_chance = self._normalize(
            trie.vocabulary.log_weights[self.piece], remaining
        )
        self._chance, self.log_chance_of_others = self._sibling_chances()

    def _normalize(self, log_weights: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Compute edge log-probabilities with a backward pass, batched by distance to chunk end."""
        log_beta = np.zeros(len(remaining) + 1)
        sort_keys = remaining.astype(np.min_scalar_type(remaining.max(initial=0)))
        by_distance = np.argsort(sort_keys, kind="stable")
        edges = concat_ranges(
            self.first_edge[by_distance], np.diff(self.first_edge)[by_distance]
        )
        offsets = sizes_to_offsets(np.diff(self.first_edge)[by_distance])
        for start, end in pairwise(find_run_offsets(remaining[by_distance])):
            level_edges = edges[offsets[start] : offsets[end]]
            edge_scores = log_weights[level_edges] + log_beta[self.target[level_edges]]
            node_starts = offsets[start:end] - offsets[start]
            log_beta[by_distance[start:end]] = np.logaddexp.reduceat(
                edge_scores, node_starts
            )
        return log_weights + log_beta[self.target] - log_beta[self.source]

    def _sibling_chances(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each edge's probability and the log of its siblings' total probability.

        The probability of each node's last edge is set to infinity. For a dominant edge, sibling
        probabilities are summed directly because computing 1 - p would lose precision.
        """
        probs = np.exp(self.log_chance)
        dominant = np.flatnonzero(probs > 0.75)
        sibling_probs = 1 - probs
        non_dominant_mass = np.bincount(self.source, probs * (probs <= 0.75))
        sibling_probs[dominant] = non_dominant_mass[self.source[dominant]]
        probs[self.first_edge[1:] - 1] = np.inf
        with np.errstate(divide="ignore"):
            return probs, np.log(sibling_probs)

    def walk(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample one random walk per text. Return the edges and each chunk's offset into them."""
        chunk_counts = np.diff(self.stretch_offsets)
        rng_state = splitmix64(seeds)[segment_ids(chunk_counts)] + concat_ranges(
            0, chunk_counts
        ).view(np.uint64)
        active = np.arange(len(self._entry))
        node = self._entry
        steps = []
        lengths = np.zeros(len(active), np.int64)
        while len(active):
            rng_state = splitmix64(rng_state)
            edge = self.first_edge.take(node)
            residual = (rng_state >> 11).view(
                np.int64
            ) * 2.0**-53 - self._chance.take(edge)
            pending = np.flatnonzero(residual >= 0)
            while len(pending):
                edge[pending] += 1
                residual = residual.compress(residual >= 0) - self._chance.take(
                    edge[pending]
                )
                pending = pending.compress(residual >= 0)
            steps.append((active, edge))
            lengths[active] = len(steps)
            node = self.target.take(edge)
            unfinished = np.flatnonzero(node != _DONE)
            active = active[unfinished]
            node = node[unfinished]
            rng_state = rng_state[unfinished]
        offsets = sizes_to_offsets(lengths)
        walk_edges = np.empty(offsets[-1], np.int64)
        for step, (active, edge) in enumerate(steps):
            walk_edges[offsets[active] + step] = edge
        return walk_edges, offsets

    def edges_from(self, node: int, excluded: Sequence[int]) -> list[int]:
        return [
            edge
            for edge in range(*self.first_edge[node : node + 2])
            if edge not in excluded
        ]

    def finish_stretch(
        self, node: int, excluded: Sequence[int], rng: np.random.Generator
    ) -> list[int]:
        """Sample a random walk from `node` to the end of its chunk, avoiding `excluded` edges."""
        edges = []
        while node != _DONE:
            candidates = self.edges_from(node, excluded)
            edges.append(
                max(candidates, key=lambda edge: self.log_chance[edge] + rng.gumbel())
            )
            node = self.target[edges[-1]]
        return edges


def _match_pieces(
    trie: PieceTrie, node_bytes: np.ndarray, remaining: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each edge's source, size and piece, sorted by source and then longest first.

    Nodes with no matching piece use byte fallback.
    """
    node = np.arange(len(node_bytes))
    state = np.ones(len(node_bytes), np.int64)
    matches = []
    unmatched = np.ones(len(node_bytes), bool)
    for size in count(1):
        state = trie.following.take(state << 8 | node_bytes[node + size - 1]).astype(
            np.int64
        )
        piece = trie.piece.take(state)
        matched = np.flatnonzero(piece >= 0)
        matches.append((node[matched], np.full(len(matched), size), piece[matched]))
        unmatched[node[matched]] = False
        active = np.flatnonzero((state > 0) & (remaining[node] > size))
        node, state = node[active], state[active]
        if not len(node):
            break
    node = np.flatnonzero(unmatched)
    matches.append(
        (node, np.ones_like(node), trie.vocabulary.byte_pieces[node_bytes[node]])
    )
    source, size, piece = (np.concatenate(column) for column in zip(*reversed(matches)))
    order = np.argsort(source, kind="stable")
    return source[order], size[order], piece[order].astype(np.int32)


@dataclass(frozen=True)
class Sample:
    edges: np.ndarray
    log_probability: float
    perturbed: float


def sample_gumbel_top_k(
    lattice: Lattice,
    text_idx: int,
    walks: Sequence[tuple[np.ndarray, np.ndarray]],
    seed: int,
) -> tuple[list[Sample], float]:
    """Sample the segmentations of a text with the highest Gumbel-perturbed log-probabilities.

    Returns up to `len(walks)` distinct segmentations and the next highest perturbed value.
    Each priority queue entry is a set of segmentations that share a path prefix and then avoid
    the excluded edges. A set's priority is its maximum perturbed value, sampled top-down as in
    Maddison et al., "A* Sampling" (2014). The backward pass makes that heuristic exact, so a
    set's best member is a plain random walk within it and no expansion is wasted.
    """
    rng = np.random.Generator(np.random.SFC64(seed))
    start_chunk, end_chunk = lattice.stretch_offsets[text_idx : text_idx + 2]
    tiebreaker = count()
    queue = [(-rng.gumbel(), next(tiebreaker), np.empty(0, np.int64), ())]
    samples = []
    for walk_edges, offsets in walks:
        if not queue:
            break
        cost, _, prefix, excluded = heapq.heappop(queue)
        if excluded:
            branch = lattice.finish_stretch(lattice.source[excluded[0]], excluded, rng)
            next_chunk = (
                start_chunk + np.count_nonzero(lattice.target[prefix] == _DONE) + 1
            )
            path = np.concatenate(
                [prefix, branch, walk_edges[offsets[next_chunk] : offsets[end_chunk]]]
            )
        else:
            path = walk_edges[offsets[start_chunk] : offsets[end_chunk]]
        cum_log_prob = np.zeros(len(path) + 1)
        np.cumsum(lattice.log_chance.take(path), out=cum_log_prob[1:])
        samples.append(Sample(path, cum_log_prob[-1], -cost))

        # Partition the set's remaining segmentations by the step where they diverge from this path.
        prefix_len = len(prefix)
        log_mass = cum_log_prob[prefix_len:-1] + lattice.log_chance_of_others.take(
            path[prefix_len:]
        )
        if excluded:
            unexplored = lattice.edges_from(
                lattice.source[excluded[0]], (*excluded, path[prefix_len])
            )
            log_mass[0] = cum_log_prob[prefix_len] + np.logaddexp.reduce(
                lattice.log_chance[unexplored]
            )
        gumbels = log_mass - np.log(rng.standard_exponential(len(log_mass)))
        for _ in range(min(len(walks) - len(samples) + 1, len(log_mass))):
            step = gumbels.argmax()
            if gumbels[step] == -np.inf:
                break
            child_excluded = (*(excluded if step == 0 else ()), path[prefix_len + step])
            truncated_cost = np.logaddexp(cost, -gumbels[step])
            heapq.heappush(
                queue,
                (
                    truncated_cost,
                    next(tiebreaker),
                    path[: prefix_len + step],
                    child_excluded,
                ),
            )
            gumbels[step] = -np.inf
    return samples, -queue[0][0] if queue else -np.inf
