"""Shingle sets, b-bit MinHash signatures and index keys for a Hamming join.

See Li and König, "b-Bit Minwise Hashing" (2010), and Norouzi et al., "Fast Search in Hamming Space
with Multi-Index Hashing" (2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit, posexplode

from shopmart.llm.arrays import splitmix64, sizes_to_offsets, concat_ranges
from shopmart.llm.words import Words, ngram_hashes


@dataclass(frozen=True)
class MinHashScheme:
    """Signature layout: `chunks` integers, each packing `symbols` MinHash values of `bits` bits.

    Two signatures that differ in at most `max_distance` symbols must, by the pigeonhole
    principle, have a chunk in which they differ in at most `chunk_errors` symbols.
    """

    chunks: int = 20
    symbols: int = 5
    bits: int = 12
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if self.symbols * self.bits > 63 or not 0 <= self.chunk_errors < self.symbols:
            raise ValueError(
                "a chunk has at most 63 bits, and more symbols than errors"
            )

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_chance(self, similarity: float) -> float:
        """Return the false negative rate, P(distance > `max_distance`), at Jaccard `similarity`."""
        length = self.chunks * self.symbols
        p_mismatch = (1 - similarity) * (1 - 2.0**-self.bits)
        return sum(
            math.comb(length, distance)
            * p_mismatch**distance
            * (1 - p_mismatch) ** (length - distance)
            for distance in range(self.max_distance + 1, length + 1)
        )

    def sign(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each shingle set's signature as one row of chunks. Empty sets get all zeros."""
        is_nonempty = np.diff(offsets) > 0
        starts = offsets[:-1][is_nonempty]
        low_bits = shingles.astype(np.uint32)
        factors = (
            splitmix64(np.arange(self.chunks * self.symbols)).astype(np.uint32) | 1
        )
        min_hashes = np.stack(
            [np.minimum.reduceat(low_bits * factor, starts) for factor in factors],
            axis=1,
        )
        symbols = (splitmix64(min_hashes) >> (64 - self.bits)).view(np.int64)
        shifts = self.bits * np.arange(self.symbols)
        packed = symbols.reshape(-1, self.chunks, self.symbols) << shifts
        signatures = np.zeros((len(is_nonempty), self.chunks), np.int64)
        signatures[is_nonempty] = packed.sum(axis=2)
        return signatures

    def chunk_distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the differing symbols in each chunk.

        Any differing bit carries into its symbol's high bit, so only the high bits are counted.
        """
        high_mask = sum(
            1 << self.bits * (position + 1) - 1 for position in range(self.symbols)
        )
        low_mask = (1 << self.bits * self.symbols) - 1 - high_mask
        diff_bits = left ^ right
        return np.bitwise_count(
            ((diff_bits & low_mask) + low_mask | diff_bits) & high_mask
        )

    def index_keys(self, signatures: DataFrame) -> DataFrame:
        """Generate a `group` join key per `node`, chunk and combination of masked symbols.

        Each mask clears `chunk_errors` symbols. `group` modulo `chunks` is the chunk index.
        """
        symbol_mask = (1 << self.bits) - 1
        masks = [
            lit(
                ~sum(
                    symbol_mask << self.bits * position for position in error_positions
                )
            ).cast("long")
            for error_positions in combinations(range(self.symbols), self.chunk_errors)
        ]
        hash_expr = "xxhash64(mask, chunk & mask)"
        return (
            signatures.select("node", posexplode("signature").alias("place", "chunk"))
            .withColumn("mask", explode(array(masks)))
            .selectExpr(
                "node",
                f"{hash_expr} div {2 * self.chunks} * {self.chunks} + place as group",
            )
        )


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's word n-grams, and the per-text offsets.

    ASCII letters are lowercased. A text with fewer than `shingle_words` words yields a single
    shingle containing all of them, and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    starts = words.offsets[:-1] + (shingle_words - 1) * np.arange(len(texts))
    padded = np.zeros(words.offsets[-1] + (shingle_words - 1) * len(texts), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes()
    sizes = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingles = ngram_hashes(padded, shingle_words)[concat_ranges(starts, sizes)]
    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    distinct_indices = np.flatnonzero(is_first_occurrence)
    return shingles[distinct_indices[:-1]], np.searchsorted(distinct_indices, offsets)
