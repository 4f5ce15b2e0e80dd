"""Exact substring deduplication over word sequences, using one FM-index per shard.

Querying every shard with every document would be quadratic, so data is sharded by content.
Each sliding window of words has an anchor (its minimizer): the n-gram with the lowest hash.
Identical windows have identical anchors, so each document is split into passages, one per run of
consecutive windows sharing an anchor, and each passage is routed only to its anchor's shard.
Anchors that occur only once are skipped.

Hashes are used only for routing. Duplicates are identified by comparing the actual words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, collect_set, desc, struct, when

from shopmart.llm.arrays import (
    Batches,
    to_list_array,
    to_numpy,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    find_run_offsets,
    segment_sums,
    rebatch_by_group,
)
from shopmart.llm.fm_index import FmIndex
from shopmart.llm.frames import KEY_TYPE, to_keyed_texts
from shopmart.llm.words import Words, from_bytes, ngram_hashes, iter_text_blocks
from shopmart.operators.skew import salted_join
from shopmart.sources.scratch import materialize

# Anchors with more passages than this are hot keys; their windows are routed individually.
CROWDED_PASSAGES = 512
# Number of most frequent anchors to salt when joining their counts back.
SALTED_ANCHORS = 128
SHARD_BYTES = 2 << 20

_PASSAGE_CACHE_SIZE = 200_000
_INTERVAL_SCHEMA = f"key {KEY_TYPE}, start long, end long"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>"
)


def remove_duplicate_substrings(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs earlier.

    Occurrences are ordered by `doc_id`, then by start position. Duplicates are detected against
    the original input, so the first occurrence is always kept. For each input row, returns
    `doc_id`, the remaining `text` with its whitespace preserved, `n_words`, `n_removed`, and the
    `removed` word index ranges (zero-based, end exclusive).

    Null text is treated as empty, and text is never truncated. Null ids sort last. Rows with the
    same id and text count as one document and get the same result; different texts sharing an id
    are ordered by hash. Other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    texts = to_keyed_texts(docs)
    passages = (
        texts.join(
            _find_shared_anchors(texts, window), col("key.digest") == col("digest")
        )
        .select("key", "text", "shared", "crowded")
        .mapInArrow(
            partial(_extract_passages, window=window),
            f"route long, passage string, {_INTERVAL_SCHEMA}",
        )
    )
    duplicates = (
        passages.repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(partial(_search_shards, window=window), _INTERVAL_SCHEMA)
        .groupBy("key")
        .agg(collect_list(struct("start", "end")).alias("repeats"))
    )
    return texts.join(materialize(duplicates), "key", "left").mapInArrow(
        _remove_intervals, _RESULT_SCHEMA
    )


def _find_shared_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Collect repeated anchors per document `digest`: hot keys in `crowded`, others in `shared`."""

    def extract_anchors(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = Words.of(block["text"])
            anchors, row_idx, _, _ = _find_anchor_runs(words, words.hashes(), window)
            digests = block["key"].field("digest").take(row_idx)
            yield pa.record_batch({"anchor": anchors, "digest": digests})

    anchors = texts.mapInArrow(extract_anchors, "anchor long, digest long")
    repeated_anchors = materialize(
        anchors.groupBy("anchor").count().filter("count > 1")
    )
    is_hot = col("count") > CROWDED_PASSAGES
    hot_anchors = repeated_anchors.filter(is_hot).orderBy(desc("count"))
    hot_keys = [row.anchor for row in hot_anchors.take(SALTED_ANCHORS)]
    return materialize(
        salted_join(anchors, repeated_anchors, "anchor", "inner", hot_keys)
        .groupBy("digest")
        .agg(
            collect_set(when(~is_hot, col("anchor"))).alias("shared"),
            collect_set(when(is_hot, col("anchor"))).alias("crowded"),
        )
    )


def _find_anchor_runs(
    words: Words, hashes: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, row index, first word and word count of each same-anchor window run."""
    ngram_size = max(window * 2 // 5, 1)
    ngrams = ngram_hashes(hashes, ngram_size).view(np.int64)
    # Pack the position into the low 32 bits to break ties leftmost and recover the argmin.
    minima = ngrams >> 32 << 32 | np.arange(len(ngrams))
    covered = 1
    ngrams_per_window = window - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        covered += step
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - window + 1, 0)
    )
    positions = minima[window_starts] & 0xFFFFFFFF
    run_offsets = find_run_offsets(positions)
    first_word = window_starts[run_offsets[:-1]]
    row_idx = np.searchsorted(words.offsets, first_word, "right") - 1
    return (
        ngrams[positions[run_offsets[:-1]]],
        row_idx,
        first_word,
        np.diff(run_offsets) + window - 1,
    )


def _extract_passages(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Yield passages to route to shards. Known duplicates are emitted with null passage text."""
    passage_cache: dict[bytes, tuple] = {}
    for block in iter_text_blocks(map(_deduplicate_rows, batches)):
        words = Words.of(block["text"])
        hashes = words.hashes()
        anchors, _, first_word, count = _find_anchor_runs(words, hashes, window)
        is_shared = np.isin(anchors, to_numpy(block["shared"].flatten()))
        yield _build_passage_batch(
            block, words, anchors[is_shared], first_word[is_shared], count[is_shared]
        )

        is_hot = np.isin(anchors, to_numpy(block["crowded"].flatten()))
        first_word = first_word[is_hot]
        count = count[is_hot]
        is_seen = _flag_seen_passages(passage_cache, block, words, first_word, count)
        window_starts = concat_ranges(
            first_word[~is_seen], count[~is_seen] - window + 1
        )
        sizes = np.full(len(window_starts), window)
        is_new = ~_flag_seen_passages(passage_cache, block, words, window_starts, sizes)
        shard_keys = ngram_hashes(hashes, window).view(np.int64)
        yield _build_passage_batch(
            block,
            words,
            shard_keys[window_starts[is_new]],
            window_starts[is_new],
            sizes[is_new],
        )

        starts = np.concatenate([first_word[is_seen], window_starts[~is_new]])
        starts, ends = _merge_intervals(
            starts, starts + np.concatenate([count[is_seen], sizes[~is_new]])
        )
        yield _build_passage_batch(block, words, None, starts, ends - starts)


def _deduplicate_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.take(_sorted_unique_indices(*batch["key"].flatten()))


def _sorted_unique_indices(*columns: pa.Array) -> np.ndarray:
    """Return one row index per distinct combination of values, in ascending value order."""
    arrays = [to_numpy(column) for column in columns]
    order = np.lexsort(arrays[::-1])
    return order[find_run_offsets(*[array[order] for array in arrays])[:-1]]


def _flag_seen_passages(
    passage_cache: dict,
    block: pa.RecordBatch,
    words: Words,
    first_word: np.ndarray,
    count: np.ndarray,
) -> np.ndarray:
    """Flag passages this task has seen at an earlier position, to deduplicate before shuffling."""
    if len(passage_cache) > _PASSAGE_CACHE_SIZE:
        passage_cache.clear()
    data = words.data.tobytes()
    row_idx = np.searchsorted(words.offsets, first_word, "right") - 1
    doc_ids, digests = (
        to_numpy(field)[row_idx].tolist() for field in block["key"].flatten()
    )
    positions = zip(doc_ids, digests, (first_word - words.offsets[row_idx]).tolist())
    spans = zip(
        words.starts[first_word].tolist(), words.ends[first_word + count - 1].tolist()
    )
    is_seen = np.zeros(len(first_word), bool)
    for index, (position, (start, end)) in enumerate(zip(positions, spans)):
        passage = data[start:end]
        if passage_cache.get(passage, position) < position:
            is_seen[index] = True
        else:
            passage_cache[passage] = position
    return is_seen


def _build_passage_batch(
    block: pa.RecordBatch,
    words: Words,
    shard_keys: np.ndarray | None,
    first_word: np.ndarray,
    count: np.ndarray,
) -> pa.RecordBatch:
    row_idx = np.searchsorted(words.offsets, first_word, "right") - 1
    key = block["key"].take(row_idx)
    start = first_word - words.offsets[row_idx]
    if shard_keys is None:
        shard_keys = key.field("digest")
        passages = pa.nulls(len(first_word), pa.string())
    else:
        passages = words.passages(first_word, count)
    return pa.record_batch(
        {
            "route": shard_keys,
            "passage": passages,
            "key": key,
            "start": start,
            "end": start + count,
        }
    )


def _search_shards(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for shard in rebatch_by_group(batches, ["route"], SHARD_BYTES):
        yield shard.filter(shard["passage"].is_null()).select(["key", "start", "end"])
        if shard["passage"].null_count < len(shard):
            yield _find_duplicate_intervals(
                shard.filter(shard["passage"].is_valid()), window
            )


def _find_duplicate_intervals(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Index the distinct passages in corpus order and match each passage against earlier ones."""
    shard = shard.take(_sorted_unique_indices(*shard["key"].flatten(), shard["start"]))

    encoded = shard["passage"].dictionary_encode()
    tokenized = pc.ascii_split_whitespace(encoded.dictionary)
    symbols = (
        to_numpy(tokenized.flatten().dictionary_encode().indices).astype(np.int64) + 1
    )
    offsets = to_numpy(tokenized.offsets).astype(np.int64)
    index = FmIndex(symbols, np.diff(offsets))

    passage_ids = to_numpy(encoded.indices).astype(np.int64)
    n_preceding = np.concatenate([[0], np.maximum.accumulate(passage_ids)[:-1] + 1])

    def get_match_lengths(row_idx: np.ndarray, end: np.ndarray) -> np.ndarray:
        is_indexed = passage_ids[row_idx] == n_preceding[row_idx]
        symbol_ends = offsets[passage_ids[row_idx]] + end
        return index.matching_statistics(
            symbols, symbol_ends, end, n_preceding[row_idx], is_indexed, window
        )

    # Most duplicates are whole passages, resolved by a single backward search from the last word.
    sizes = np.diff(offsets)[passage_ids]
    suffix_lengths = get_match_lengths(np.arange(len(shard)), sizes)
    n_unresolved = sizes - np.maximum(suffix_lengths, window)
    row_idx, end = segment_ids(n_unresolved), concat_ranges(window, n_unresolved)
    lengths = np.concatenate([suffix_lengths, get_match_lengths(row_idx, end)])
    row_idx = np.concatenate([np.arange(len(shard)), row_idx])
    end = np.concatenate([sizes, end]) + to_numpy(shard["start"])[row_idx]
    intervals = pa.record_batch(
        {"key": shard["key"].take(row_idx), "start": end - lengths, "end": end}
    )
    return intervals.filter(lengths > 0)


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping intervals, but not adjacent ones, which may belong to different texts."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _remove_intervals(batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = Words.of(block["text"])
        interval_counts = to_numpy(block["repeats"].value_lengths().fill_null(0))
        base_offsets = np.repeat(words.offsets[:-1], interval_counts)
        intervals = block["repeats"].flatten()
        starts, ends = _merge_intervals(
            *(to_numpy(bound) + base_offsets for bound in intervals.flatten())
        )
        interval_offsets = np.searchsorted(starts, words.offsets)
        row_idx = segment_ids(np.diff(interval_offsets))

        # Also remove each interval's trailing whitespace, up to the next word or end of the text.
        next_word_starts = np.append(words.starts, len(words.data))[ends]
        removed_bytes = (
            np.minimum(next_word_starts, words.text_offsets[row_idx + 1])
            - words.starts[starts]
        )
        keep_mask = np.ones(len(words.data), bool)
        keep_mask[concat_ranges(words.starts[starts], removed_bytes)] = False
        text = from_bytes(
            words.data[keep_mask],
            words.text_offsets - sizes_to_offsets(removed_bytes)[interval_offsets],
        )
        bounds = [starts - words.offsets[row_idx], ends - words.offsets[row_idx]]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "text": text,
                "n_words": words.counts,
                "n_removed": segment_sums(ends - starts, interval_offsets).astype(
                    np.int64
                ),
                "removed": to_list_array(
                    interval_offsets,
                    pa.StructArray.from_arrays(bounds, ["start", "end"]),
                ),
            }
        )
