"""Bit-level prediction with hashed counters, a gated logistic mixer and an adaptive probability map.

An event is a byte and its preceding context bytes, packed into one integer. Arrays in this module
have one row for each of the eight bit positions and one column per event.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shopmart.llm.arrays import splitmix64
from shopmart.llm.words import LOW_BYTE_MASKS

_PRIOR_COUNT = 0.4
# Exact counts have no hash collisions, so they need less smoothing than hashed counts.
_EXACT_PRIOR_COUNT = 0.02
# Log-odds are quantized to 16-bit integers with this step size.
_LOG_ODDS_UNIT = np.float32(1 / 512)
_CONFIDENCE_LEVELS = 12
_NUM_GATES = 8 * _CONFIDENCE_LEVELS
_MAP_BUCKETS = 16
_MAP_CELLS = 256 * _MAP_BUCKETS
_MIXER_RATE, _MAP_RATE = 0.08, 0.02
_BIT_POSITIONS = np.arange(8)[:, None]


def encode_byte_events(data: np.ndarray, context_length: int) -> np.ndarray:
    """Pack each byte and the `context_length` bytes before it into one integer."""
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    return (
        np.ndarray(len(data), ">u8", padded, strides=(1,))
        & LOW_BYTE_MASKS[context_length + 1]
    )


def count_bits(
    counts: np.ndarray,
    events: np.ndarray,
    frequencies: np.ndarray,
    orders: Sequence[int],
) -> None:
    """Add the events' bits to `counts[cell, bit]` in place, once per context order."""
    outcomes = _encode_bit_outcomes(events)
    for order in orders:
        indices = _counter_indices(events, outcomes, order, len(counts))
        np.add.at(counts.ravel(), indices.ravel(), np.tile(frequencies, 8))


@dataclass(frozen=True)
class BitPredictions:
    """Per-bit log-odds from each predictor, with the confidence level of the last predictor."""

    outcomes: np.ndarray
    inputs: list[np.ndarray]
    confidence: np.ndarray

    def with_counts(
        self, matches: np.ndarray, mismatches: np.ndarray
    ) -> BitPredictions:
        """Add a predictor from exact counts of the observed bit and its complement in a context."""
        match_log_odds = np.log(
            (matches + _EXACT_PRIOR_COUNT) / (mismatches + _EXACT_PRIOR_COUNT)
        )
        log_odds = np.where(self.outcomes & 1, match_log_odds, -match_log_odds)
        level = np.minimum(
            np.log2(matches + mismatches + 1), _CONFIDENCE_LEVELS // 2 - 1
        )
        is_deterministic = np.minimum(matches, mismatches) == 0
        confidence = 2 * level.astype(np.uint8) + is_deterministic
        return BitPredictions(self.outcomes, [*self.inputs, log_odds], confidence)


class ByteContexts:
    """Byte-context predictors backed by a count table from `count_bits`.

    Set `leave_out` to 1 when training a mixer to exclude the target bit from its own counter
    (leave-one-out). Otherwise a context seen only once would appear to be a perfect predictor.
    """

    def __init__(
        self, counts: np.ndarray, orders: Sequence[int], leave_out: int
    ) -> None:
        self._orders = orders
        self._log_odds = np.empty(counts.shape, np.int16)
        for bit in (0, 1):
            zeros = np.maximum(counts[:, 0] - leave_out * (1 - bit), 0) + _PRIOR_COUNT
            ones = np.maximum(counts[:, 1] - leave_out * bit, 0) + _PRIOR_COUNT
            self._log_odds[:, bit] = np.rint(np.log(ones / zeros) / _LOG_ODDS_UNIT)
        log_counts = np.log2(np.maximum(counts[:, 0] + counts[:, 1] - leave_out, 0) + 1)
        self._confidence = np.minimum(log_counts, _CONFIDENCE_LEVELS - 1).astype(
            np.uint8
        )

    def evidence(self, events: np.ndarray) -> BitPredictions:
        outcomes = _encode_bit_outcomes(events)
        indices = [
            _counter_indices(events, outcomes, order, len(self._confidence))
            for order in self._orders
        ]
        inputs = [self._log_odds.take(idx) * _LOG_ODDS_UNIT for idx in indices]
        return BitPredictions(outcomes, inputs, self._confidence.take(indices[-1] >> 1))


class Mixer:
    """Sums log-odds with gate-selected weights, then applies an adaptive probability map.

    Trained by online gradient descent on the coding cost, with AdaGrad step sizes.
    """

    def __init__(self, parameters: np.ndarray) -> None:
        self.parameters = parameters.astype(np.float32)
        self._squares = np.ones(len(parameters))
        sizes = [len(parameters) - _MAP_CELLS, _MAP_CELLS]
        self._rates = np.repeat([_MIXER_RATE, _MAP_RATE], sizes)

    @classmethod
    def untrained(cls, relative_weights: Sequence[float]) -> Mixer:
        """Create a mixer with the given relative predictor weights and no map correction."""
        weights = np.repeat(relative_weights, _NUM_GATES) / sum(relative_weights)
        return cls(np.concatenate([weights, np.zeros(_MAP_CELLS)]))

    def bits(self, predictions: BitPredictions) -> np.ndarray:
        """Return the coding cost of each event in bits."""
        *_, refined = self._predict(predictions)
        error_log_odds = np.minimum(
            np.where(predictions.outcomes & 1, -refined, refined), 80
        )
        return np.log1p(np.exp(error_log_odds)).sum(axis=0) / np.log(np.float32(2))

    def update(self, predictions: BitPredictions, frequencies: np.ndarray) -> None:
        gate, mixed, map_cell, refined = self._predict(predictions)
        targets = (predictions.outcomes & 1).astype(np.float32)
        mixer_error, map_error = (
            (targets - (1 + np.tanh(log_odds / 2)) / 2) * frequencies.astype(np.float32)
            for log_odds in (mixed, refined)
        )
        gate = gate.ravel()
        gradient = np.concatenate(
            [
                np.bincount(gate, (mixer_error * x).ravel(), _NUM_GATES)
                for x in predictions.inputs
            ]
            + [np.bincount(map_cell.ravel(), map_error.ravel(), _MAP_CELLS)]
        )
        self._squares += gradient**2
        self.parameters += self._rates * gradient / np.sqrt(self._squares)

    def _predict(self, predictions: BitPredictions) -> tuple[np.ndarray, ...]:
        """Return the gate, mixed log-odds, map cell and refined log-odds for each bit."""
        weights = self.parameters[:-_MAP_CELLS].reshape(-1, _NUM_GATES)
        gate = _BIT_POSITIONS * _CONFIDENCE_LEVELS + predictions.confidence
        mixed = sum(w.take(gate) * x for w, x in zip(weights, predictions.inputs))
        bucket = np.clip(mixed + _MAP_BUCKETS // 2, 0, _MAP_BUCKETS - 1).astype(
            np.int64
        )
        map_cell = (predictions.outcomes >> 1) * _MAP_BUCKETS + bucket
        return (
            gate,
            mixed,
            map_cell,
            mixed + self.parameters[-_MAP_CELLS:].take(map_cell),
        )


def _encode_bit_outcomes(events: np.ndarray) -> np.ndarray:
    """Encode each of a byte's eight bits as a leading 1, the preceding bits and the bit itself."""
    return (events.view(np.int64) & 0xFF | 0x100) >> (7 - _BIT_POSITIONS)


def _counter_indices(
    events: np.ndarray, outcomes: np.ndarray, order: int, num_cells: int
) -> np.ndarray:
    """Return the outcomes' indices in the flattened counts. A context's cells are contiguous."""
    context_hash = splitmix64(
        events >> 8 & LOW_BYTE_MASKS[order] | np.uint64(order << 56)
    ).view(np.int64)
    return (2 * (context_hash & (num_cells - 1)) + outcomes) & (2 * num_cells - 1)
