"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

Batches = Iterable[pa.RecordBatch]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment in double precision. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.float64
    )
    return sums


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_numpy(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def release_unused() -> None:
    """Release unused Arrow pool memory to the OS, e.g. after freeing a large hash table.

    Otherwise Arrow retains it for the lifetime of the worker, and NumPy cannot use it.
    """
    pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Batches, keys: Sequence[str], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by integer `keys` into batches of roughly `target_bytes`.

    Groups are never split across batches, so the caller must bound the group size.
    """
    buffer: list[pa.RecordBatch] = []
    buffered_bytes, last_key = 0.0, None
    for batch in filter(len, batches):
        key_columns = [to_numpy(batch[key]) for key in keys]
        group_starts = find_run_offsets(*key_columns)[:-1]
        row_bytes = batch.nbytes / len(batch)
        slice_starts = group_starts[
            find_run_offsets(group_starts * row_bytes * 4 // target_bytes)[:-1]
        ]
        for start, end in pairwise([*slice_starts, len(batch)]):
            if (
                buffered_bytes >= target_bytes
                and [column[start] for column in key_columns] != last_key
            ):
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0.0
            buffer.append(batch.slice(start, end - start))
            buffered_bytes += (end - start) * row_bytes
            last_key = [column[end - 1] for column in key_columns]
    if buffer:
        yield pa.concat_batches(buffer)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets with union-find. `roots` maps each element to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
