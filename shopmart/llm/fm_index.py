"""A compressed FM-index over one shard of passages, with batched pattern search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and, for the
level-wise layout of the wavelet trees, Claude and Navarro, "The Wavelet Matrix" (2012).
"""

from __future__ import annotations

import numpy as np

from shopmart.llm.arrays import sizes_to_offsets, segment_ids


class WaveletTree:
    """A sequence of integers up to `max_value`, stored as one packed bit vector per bit position.

    Queries take `bounds` of shape (2, n): the start and end of n ranges of the sequence.
    """

    def __init__(self, values: np.ndarray, max_value: int) -> None:
        self._levels = []
        values = values.astype(np.int32)
        for shift in reversed(range(int(max_value).bit_length())):
            is_set = (values & (1 << shift)) != 0
            packed = np.zeros(len(values) // 32 + 1, "<u4")
            packed.view(np.uint8)[: (len(values) + 7) // 8] = np.packbits(
                is_set, bitorder="little"
            )
            rank_offsets = sizes_to_offsets(np.bitwise_count(packed))
            # A cell's low 32 bits hold data; its high bits hold the popcount of all earlier cells.
            cells = rank_offsets[:-1] << 32 | packed
            self._levels.append((shift, cells, len(values) - rank_offsets[-1]))
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def descend(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Map the occurrences of each value within its range to a range at the leaf level."""
        for shift, cells, num_zeros in self._levels:
            rank1 = self._rank(cells, bounds)
            rank0 = bounds - rank1
            bounds = rank0 + (values >> shift & 1) * (rank1 + num_zeros - rank0)
        return bounds

    def count_below(self, limits: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Count the values in each range that are less than the corresponding limit."""
        counts = np.zeros(len(limits), np.int64)
        for shift, cells, num_zeros in self._levels:
            rank1 = self._rank(cells, bounds)
            rank0 = bounds - rank1
            limit_bit = limits >> shift & 1
            counts += limit_bit * (rank0[1] - rank0[0])
            bounds = rank0 + limit_bit * (rank1 + num_zeros - rank0)
        return counts

    @staticmethod
    def _rank(cells: np.ndarray, positions: np.ndarray) -> np.ndarray:
        cell = cells.take(positions >> 5)
        return (cell >> 32) + np.bitwise_count(cell & ((1 << (positions & 31)) - 1))


class FmIndex:
    """An index of numbered passages, built from positive `symbols` and the passage `sizes`.

    Neither the text nor the suffix array is stored, only wavelet trees over the Burrows-Wheeler
    transform and over the passage id of each sorted suffix.
    """

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray) -> None:
        text = np.insert(symbols.astype(np.int64), np.cumsum(sizes), 0)
        suffixes = _suffix_array(text, len(sizes))
        alphabet = np.arange(text.max() + 1)
        self._size = len(text)
        self._preceding = WaveletTree(text[suffixes - 1], alphabet[-1])
        self._passages = WaveletTree(segment_ids(sizes + 1)[suffixes], len(sizes))
        first_leaf = self._preceding.descend(alphabet, np.zeros_like(alphabet))
        self._leaf_to_suffix = sizes_to_offsets(np.bincount(text))[:-1] - first_leaf

    def matching_statistics(
        self,
        query: np.ndarray,
        ends: np.ndarray,
        max_lengths: np.ndarray,
        passage_limits: np.ndarray,
        is_indexed: np.ndarray,
        min_length: int,
    ) -> np.ndarray:
        """Return the length of the longest match ending at each of `ends` (exclusive) in `query`.

        Matches are capped at `max_lengths` and must be in a passage with an id below
        `passage_limits`. Lengths below `min_length` are reported as 0. `is_indexed` marks queries
        that are themselves later passages in the index, whose search can stop once only the
        self-match remains.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        bounds = np.tile([[0], [self._size]], len(ends))
        length = 0
        while len(active):
            length += 1
            symbols = query[ends[active] - length]
            bounds = (
                self._preceding.descend(symbols, bounds) + self._leaf_to_suffix[symbols]
            )
            if length < min_length:
                has_match = bounds[1] - bounds[0] > is_indexed[active]
            else:
                has_match = (
                    self._passages.count_below(passage_limits[active], bounds) > 0
                )
                lengths[active[has_match]] = length
            has_match &= max_lengths[active] > length
            active = active.compress(has_match)
            bounds = bounds.compress(has_match, axis=1)
        return lengths


def _suffix_array(text: np.ndarray, num_passages: int) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each passage ends in a 0 sentinel, ranked by position."""
    ranks = text + num_passages
    ranks[text == 0] = np.arange(num_passages)
    prefix_length = 1
    while True:
        rank_pairs = ranks << 32
        rank_pairs[:-prefix_length] |= ranks[prefix_length:]
        order = np.argsort(rank_pairs)
        ranks[order] = sizes_to_offsets(np.diff(rank_pairs[order]) != 0)
        if ranks[order[-1]] == len(text) - 1:
            return order
        prefix_length *= 2
