"""Exact next-byte counts for every word prefix, for a vocabulary of any size.

A word's first few bytes are its stem; the remaining bytes and a trailing space are its suffix.
Every prefix preceding a suffix byte starts with the stem, so words are sharded by stem and each
shard serves lookups for its words independently. The shard count grows with the vocabulary.

A skewed stem with many words, such as "http", is split into parts by hashing the whole word. Each
part is modeled separately, so a word incurs an initial coding cost to select its part, based on
that part's share of the stem's frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from shopmart.llm.arrays import (
    Batches,
    splitmix64,
    to_numpy,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    find_run_offsets,
)
from shopmart.llm.bit_mixer import encode_byte_events
from shopmart.llm.words import iter_block_groups, iter_text_blocks, to_bytes
from shopmart.operators.skew import adaptive_skew_join
from shopmart.sources.scratch import materialize

# Target bytes of distinct words per shard and per stem part. Parts are hash-partitioned, so they
# must be much smaller than a shard to keep the shards balanced.
SHARD_BYTES = 1 << 20
PART_BYTES = 1 << 16

_QUERY_BLOCK_BYTES = 8 << 20
# Hashing allocates about ten 64-bit arrays with one entry per byte, so it runs on small blocks.
_HASH_BLOCK_BYTES = 1 << 18
_EMPTY_WORD_BATCH = pa.record_batch({"text": [""], "uses": [0], "part": [0]}).slice(
    0, 0
)
# Number of leading bits shared by two bytes, indexed by their XOR.
_COMMON_PREFIX_BITS = np.array([8 - xor.bit_length() for xor in range(256)])


class ShardedWords:
    """A materialized vocabulary (`token` and its frequency, `uses`) and its sharding scheme."""

    def __init__(self, counts: DataFrame, stem_bytes: int) -> None:
        self.counts, self._stem_bytes = counts, stem_bytes
        total_bytes = F.sum(octet_length("token"))
        self.shards = counts.agg(ceil(total_bytes / SHARD_BYTES)).first()[0] or 1
        self._divided = materialize(
            self._with_stem(counts)
            .groupBy("stem")
            .agg(
                ceil(total_bytes / PART_BYTES).alias("parts"),
                F.sum("uses").alias("stem_uses"),
            )
            .filter("parts > 1")
        )

    def deal(self, queries: DataFrame) -> DataFrame:
        """Build one partition per `Shard`, with vocabulary words sorted before query words.

        `queries` has the same columns as `counts`. A word shorter than a stem has an empty suffix.
        """
        vocabulary = self.counts.withColumn("is_wanted", lit(False))
        words = self._with_stem(
            vocabulary.unionByName(queries.withColumn("is_wanted", lit(True)))
        )
        part = pmod(xxhash64("token"), col("parts")).alias("part")
        return (
            adaptive_skew_join(words, self._divided, "stem")
            .fillna({"parts": 1, "stem_uses": 0})
            .repartition(self.shards, "stem", part)
            .sortWithinPartitions("is_wanted")
            .select(
                col("token").alias("text"),
                "uses",
                "is_wanted",
                part,
                "parts",
                "stem_uses",
            )
        )

    def _with_stem(self, words: DataFrame) -> DataFrame:
        stem = substring(col("token").cast("binary"), 1, self._stem_bytes)
        return words.withColumn("stem", stem)


@dataclass(frozen=True)
class SuffixSteps:
    """The distinct (prefix, next byte) steps in a batch of word suffixes, sorted by prefix hash.

    Each step has an encoded byte event, a prefix hash and a frequency (`uses`). `step_at` maps each
    suffix byte to its step index, and `offsets` marks the word boundaries within those bytes.
    """

    events: np.ndarray
    prefixes: np.ndarray
    uses: np.ndarray
    step_at: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.RecordBatch, stem_bytes: int) -> SuffixSteps:
        sizes = np.maximum(
            to_numpy(pc.binary_length(words["text"])) + 1 - stem_bytes, 0
        )
        offsets = sizes_to_offsets(sizes)
        steps = np.empty(offsets[-1], np.uint64)
        events = np.empty(offsets[-1], np.uint64)
        start_row = 0
        for block in iter_text_blocks([words], _HASH_BLOCK_BYTES):
            span = slice(offsets[start_row], offsets[start_row + len(block)])
            steps[span], events[span] = _compute_suffix_steps(block, stem_bytes)
            start_row += len(block)

        order = np.argsort(steps)
        steps = steps[order]
        run_offsets = find_run_offsets(steps)
        steps = steps[run_offsets[:-1]]
        events = events[order[run_offsets[:-1]]]
        step_idx = np.empty_like(order)
        step_idx[order] = segment_ids(np.diff(run_offsets))
        frequencies = np.bincount(
            step_idx, np.repeat(to_numpy(words["uses"]).astype(np.float64), sizes)
        )
        return cls(events, steps >> 8, frequencies, step_idx, offsets)


class Shard:
    """One partition of `ShardedWords.deal`. Loads its vocabulary and streams its query words."""

    def __init__(self, batches: Batches, stem_bytes: int) -> None:
        self._stem_bytes = stem_bytes
        self._unread = iter(batches)
        vocab_batches = []
        for batch in self._unread:
            vocab_batches.append(batch.slice(0, batch["is_wanted"].false_count))
            if len(vocab_batches[-1]) < len(batch):
                self._unread = chain(
                    [batch.slice(len(vocab_batches[-1]))], self._unread
                )
                break
        self.known = SuffixSteps.of(
            pa.concat_batches(vocab_batches or [_EMPTY_WORD_BATCH]), stem_bytes
        )
        self._followers = self.known.events.astype(np.uint8)

    def wanted(self) -> Iterator[tuple[pa.RecordBatch, SuffixSteps]]:
        for words in map(
            pa.concat_batches, iter_block_groups(self._unread, _QUERY_BLOCK_BYTES)
        ):
            yield words, SuffixSteps.of(words, self._stem_bytes)

    def part_bits(self, words: pa.RecordBatch, suffixes: SuffixSteps) -> np.ndarray:
        """Return the bits needed to encode each word's stem part, or zero for an unsplit stem."""
        n_parts = to_numpy(words["parts"])
        bits = np.zeros(len(words))
        split_idx = np.flatnonzero(n_parts > 1)
        # Words in a part share only a few initial suffix steps, so look each one up once.
        first_steps, inverse_idx = np.unique(
            suffixes.step_at[suffixes.offsets[split_idx]], return_inverse=True
        )
        matches, mismatches = self.counts(suffixes, first_steps)
        smoothed_totals = (to_numpy(words["stem_uses"]) + n_parts)[split_idx]
        bits[split_idx] = np.log2(
            smoothed_totals / (matches[0] + mismatches[0] + 1)[inverse_idx]
        )
        return bits

    def counts(
        self, suffixes: SuffixSteps, step: slice | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count vocabulary continuations that match and mismatch each bit of the selected bytes."""
        prefixes = suffixes.prefixes[step]
        query_bytes = suffixes.events[step].astype(np.uint8)
        starts = np.searchsorted(self.known.prefixes, prefixes)
        sizes = np.searchsorted(self.known.prefixes, prefixes, "right") - starts
        query_idx = segment_ids(sizes)
        vocab_idx = concat_ranges(starts, sizes)
        common_bits = _COMMON_PREFIX_BITS[
            self._followers[vocab_idx] ^ query_bytes[query_idx]
        ]
        histogram = np.bincount(
            common_bits * len(query_bytes) + query_idx,
            self.known.uses[vocab_idx],
            9 * len(query_bytes),
        )
        histogram = histogram.astype(np.float32).reshape(9, len(query_bytes))
        return np.cumsum(histogram[:0:-1], axis=0)[::-1], histogram[:-1]


def _compute_suffix_steps(
    words: pa.RecordBatch, stem_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed (prefix hash, byte) key and the encoded event for each suffix byte."""
    padded = pc.binary_join_element_wise(words["text"].cast(pa.string()), "", " ")
    data, offsets = to_bytes(padded)
    sizes = np.diff(offsets)
    positions = concat_ranges(0, sizes)
    byte_hashes = splitmix64(positions << 8 | data)
    prefix_sums = np.cumsum(byte_hashes) - byte_hashes
    word_bases = prefix_sums[offsets[:-1]] + to_numpy(words["part"]).astype(np.uint64)
    is_suffix = positions >= stem_bytes
    prefix_hashes = splitmix64((prefix_sums - np.repeat(word_bases, sizes))[is_suffix])
    return (
        prefix_hashes << 8 | data[is_suffix],
        encode_byte_events(data, stem_bytes)[is_suffix],
    )
