"""A byte-level language model based on online logistic context mixing.

Each bit is predicted by one counter for each of several hashed contexts. A mixer sums their
log-odds with gate-selected weights, and an adaptive probability map refines the result. See
Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005).

Short contexts share one broadcast table and are the only predictors for a word's stem (its first
bytes). The ending (the remaining bytes) also uses the full word prefix as a context. Prefix
counters grow with the corpus, so they stay sharded. An ending's contexts never cross a word
boundary, so endings are scored once per distinct word.

Counts are additive, so they are aggregated over the whole training corpus. Mixers and maps are then
trained online: each task updates its own copy in minibatches of a few thousand bytes, and the
parameters are averaged across tasks. Scoring does not update the model, so each document is scored
independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopmart.llm import tokens
from shopmart.llm.arrays import (
    Batches,
    to_numpy,
    sizes_to_offsets,
    release_unused,
    segment_sums,
)
from shopmart.llm.bit_mixer import (
    ByteContexts,
    BitPredictions,
    Mixer,
    count_bits,
    encode_byte_events,
)
from shopmart.llm.frames import KEY_TYPE, to_keyed_texts, sum_partition_vectors
from shopmart.llm.vectors import chunks
from shopmart.llm.word_prefixes import Shard, ShardedWords
from shopmart.llm.words import LOW_BYTE_MASKS, iter_block_groups, is_word_byte, to_bytes
from shopmart.operators.skew import adaptive_skew_join
from shopmart.sources.scratch import materialize

# One partition's mixer training data, as (predictions, event frequencies) minibatches.
TrainingBatches = Iterator[tuple[BitPredictions, np.ndarray]]

_END_OF_TEXT = ord("\n")
_BLOCK_BYTES = 8 << 20
_STEP_EVENTS = 2048
_MIN_STEPS_PER_BLOCK = 32


@dataclass(frozen=True)
class ContextMixer:
    """A trained model. `counts[cell, bit]` is how often the bit followed the cell's contexts."""

    orders: tuple[int, ...]
    counts: np.ndarray
    words: ShardedWords
    stem_mixer: Mixer
    ending_mixer: Mixer


def train(
    docs: DataFrame, orders: Sequence[int] = (1, 2, 3, 4), table_bits: int = 22
) -> ContextMixer:
    """Train a model on the full text of `docs`. With no documents, each bit has probability 0.5.

    `orders` are the short context lengths in bytes; the largest is also the stem length. These
    contexts share 2 ** `table_bits` cells, which bounds the data collected and broadcast.
    """
    orders = tuple(sorted(orders))
    if not orders or orders[0] < 0 or not 1 <= orders[-1] <= 7:
        raise ValueError("contexts are 0 to 7 bytes long, and the longest at least 1")
    texts = to_keyed_texts(docs).select("text")
    num_cells, max_order = 1 << table_bits, orders[-1]

    def count_partition_bits(batches: Batches) -> np.ndarray:
        counts = np.zeros((num_cells, 2), np.int64)
        for blocks in iter_block_groups(batches, _BLOCK_BYTES):
            events, frequencies = _count_events(
                _extract_events(block["text"], max_order)[0] for block in blocks
            )
            for chunk in chunks(len(events), _STEP_EVENTS):
                count_bits(counts, events[chunk], frequencies[chunk], orders)
        return counts

    words = ShardedWords(tokens.count(docs), max_order)
    counts = sum_partition_vectors(texts, count_partition_bits, 2 * num_cells).reshape(
        num_cells, 2
    )
    contexts_bc = docs.sparkSession.sparkContext.broadcast(
        ByteContexts(counts, orders, leave_out=1)
    )

    def iter_stem_batches(batches: Batches) -> TrainingBatches:
        for blocks in iter_block_groups(batches, _BLOCK_BYTES):
            extracted = (_extract_events(block["text"], max_order) for block in blocks)
            events, frequencies = _count_events(
                events[in_stem] for events, in_stem, _ in extracted
            )
            for minibatch in _minibatch_slices(len(events)):
                yield contexts_bc.value.evidence(events[minibatch]), frequencies[
                    minibatch
                ]

    def iter_ending_batches(batches: Batches) -> TrainingBatches:
        shard = Shard(batches, max_order)
        known = shard.known
        # Events are in hash order, so contiguous slices make representative minibatches.
        batch_size = min(len(known.events) // _MIN_STEPS_PER_BLOCK + 1, _STEP_EVENTS)
        for minibatch in chunks(len(known.events), batch_size):
            matches, mismatches = shard.counts(known, minibatch)
            predictions = contexts_bc.value.evidence(known.events[minibatch])
            yield predictions.with_counts(matches - 1, mismatches), known.uses[
                minibatch
            ]

    uniform_weights = [1] * len(orders)
    stem_mixer = _train_mixer(
        texts, iter_stem_batches, Mixer.untrained(uniform_weights)
    )
    # The word prefix subsumes all short contexts, so it starts with twice their combined weight.
    initial_ending_mixer = Mixer.untrained([*uniform_weights, 2 * sum(uniform_weights)])
    ending_mixer = _train_mixer(
        words.deal(words.counts.limit(0)), iter_ending_batches, initial_ending_mixer
    )
    contexts_bc.destroy()
    return ContextMixer(orders, counts, words, stem_mixer, ending_mixer)


def score(docs: DataFrame, model: ContextMixer) -> DataFrame:
    """Score each row, returning `key`, `doc_id`, `n_bytes`, total `bits` and `bits_per_byte`.

    Text is normalized first: A-Z is lowercased, each word is followed by one space, and an
    end-of-text marker is appended. Null or empty text therefore counts as one byte. Texts and words
    are never truncated. Duplicate rows are each scored, ids may be null, and other columns are
    ignored.
    """
    contexts = ByteContexts(model.counts, model.orders, leave_out=0)
    contexts_bc = docs.sparkSession.sparkContext.broadcast(contexts)
    max_order = model.orders[-1]
    stem_mixer = model.stem_mixer
    ending_mixer = model.ending_mixer

    def score_partition_stems(batches: Batches) -> Iterator[pa.RecordBatch]:
        for blocks in iter_block_groups(batches, _BLOCK_BYTES):
            yield from _score_stems(blocks, max_order, contexts_bc.value, stem_mixer)

    def score_partition_endings(batches: Batches) -> Iterator[pa.RecordBatch]:
        shard = Shard(batches, max_order)
        for words, queries in shard.wanted():
            bits = np.empty(len(queries.events), np.float32)
            for chunk in chunks(len(bits), _STEP_EVENTS):
                predictions = contexts_bc.value.evidence(queries.events[chunk])
                bits[chunk] = ending_mixer.bits(
                    predictions.with_counts(*shard.counts(queries, chunk))
                )
            word_bits = segment_sums(
                bits[queries.step_at], queries.offsets
            ) + shard.part_bits(words, queries)
            yield pa.record_batch(
                {"token": words["text"], "uses": words["uses"], "value": word_bits}
            )

    sharded_words = model.words.deal(tokens.count(docs))
    ending_scores = materialize(
        sharded_words.mapInArrow(
            score_partition_endings, "token string, uses long, value double"
        )
    )
    stem_scores = to_keyed_texts(docs).mapInArrow(
        score_partition_stems, f"key {KEY_TYPE}, doc_id long, n_bytes long, bits double"
    )
    return (
        adaptive_skew_join(
            stem_scores,
            tokens.sum_token_values(docs, ending_scores).dropDuplicates(["key"]),
            "key",
        )
        .selectExpr("key", "doc_id", "n_bytes", "bits + total as bits")
        .withColumn("bits_per_byte", col("bits") / col("n_bytes"))
    )


def _train_mixer(
    df: DataFrame,
    make_batches: Callable[[Batches], TrainingBatches],
    initial_mixer: Mixer,
) -> Mixer:
    """Train one mixer per partition and average the parameters, weighted by bytes processed."""

    def train_partition(batches: Batches) -> np.ndarray:
        mixer = Mixer(initial_mixer.parameters)
        num_bytes = 0
        for predictions, frequencies in make_batches(batches):
            mixer.update(predictions, frequencies)
            num_bytes += frequencies.sum()
        return np.append(mixer.parameters.astype(np.float64), 1) * num_bytes

    weighted_sum = sum_partition_vectors(
        df, train_partition, len(initial_mixer.parameters) + 1
    )
    return (
        Mixer(weighted_sum[:-1] / weighted_sum[-1])
        if weighted_sum[-1]
        else initial_mixer
    )


def _score_stems(
    blocks: Sequence[pa.RecordBatch],
    max_order: int,
    contexts: ByteContexts,
    mixer: Mixer,
) -> Iterator[pa.RecordBatch]:
    """Yield each text's `n_bytes` and the cost in `bits` of its stems and end-of-text marker."""
    stems = [
        (pa.array(events[in_stem]).dictionary_encode(), in_stem, offsets)
        for events, in_stem, offsets in (
            _extract_events(block["text"], max_order) for block in blocks
        )
    ]
    events, block_indices = _deduplicate_events(
        [encoded.dictionary for encoded, _, _ in stems]
    )
    bits = np.empty(len(events), np.float32)
    for chunk in chunks(len(events), _STEP_EVENTS):
        bits[chunk] = mixer.bits(contexts.evidence(events[chunk]))
    for block, (encoded, in_stem, offsets), indices in zip(
        blocks, stems, block_indices
    ):
        byte_costs = np.zeros(len(in_stem), np.float32)
        byte_costs[in_stem] = bits[indices][to_numpy(encoded.indices)]
        totals = {
            "n_bytes": np.diff(offsets),
            "bits": segment_sums(byte_costs, offsets),
        }
        yield pa.record_batch(
            {"key": block["key"], "doc_id": block["doc_id"], **totals}
        )


def _extract_events(
    texts: pa.Array, max_order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an event per normalized byte, a mask of stems and end markers, and text offsets."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    data, offsets = to_bytes(pc.ascii_lower(pc.ascii_ltrim_whitespace(padded)))
    whitespace = np.flatnonzero(~is_word_byte(data))
    extra_whitespace = whitespace[1:][np.diff(whitespace) == 1]
    data = data.copy()
    data[whitespace] = ord(" ")
    offsets = offsets - np.searchsorted(extra_whitespace, offsets)
    data = np.insert(np.delete(data, extra_whitespace), offsets[1:], _END_OF_TEXT)
    offsets += np.arange(len(offsets))

    events = encode_byte_events(data, max_order)
    in_stem = np.zeros(len(data), bool)
    is_separator = np.concatenate([np.ones(max_order, bool), ~is_word_byte(data)])
    for pos in range(max_order):
        events[offsets[:-1][np.diff(offsets) > pos] + pos] &= LOW_BYTE_MASKS[pos + 1]
        in_stem |= is_separator[pos : pos + len(data)]
    return events, in_stem, offsets


def _count_events(blocks: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct events and their frequencies. Identical events get identical predictions."""
    value_counts = [pa.array(events).value_counts().flatten() for events in blocks]
    distinct_events, block_indices = _deduplicate_events(
        [events for events, _ in value_counts]
    )
    frequencies = np.zeros(len(distinct_events), np.int64)
    for indices, (_, block_counts) in zip(block_indices, value_counts):
        frequencies[indices] += to_numpy(block_counts)
    return distinct_events, frequencies


def _deduplicate_events(
    blocks: Sequence[pa.Array],
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct events in first-seen order, and each block's indices into them."""
    encoded = pa.concat_arrays(blocks).dictionary_encode()
    release_unused()
    split_points = sizes_to_offsets([len(events) for events in blocks])[1:-1]
    return to_numpy(encoded.dictionary), np.split(
        to_numpy(encoded.indices), split_points
    )


def _minibatch_slices(num_events: int) -> list[slice]:
    """Return strided slices, so each minibatch samples from across the whole block."""
    stride = max(-(-num_events // _STEP_EVENTS), _MIN_STEPS_PER_BLOCK)
    return [slice(start, None, stride) for start in range(min(stride, num_events))]
