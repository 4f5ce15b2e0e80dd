"""Vectorized word tokenization and hashing over blocks of texts.

A word is a run of characters other than ASCII whitespace (space, and tab through carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopmart.llm.arrays import (
    Batches,
    splitmix64,
    to_numpy,
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# LOW_BYTE_MASKS[n] selects the lowest n bytes of a 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

_ROW_OVERHEAD_BYTES = 32


def iter_text_blocks(
    batches: Batches, target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about `target_bytes` bytes of `text`."""
    for batch in batches:
        offsets = sizes_to_offsets(
            to_numpy(pc.binary_length(batch["text"])) + _ROW_OVERHEAD_BYTES
        )
        for start, end in pairwise(find_run_offsets(offsets[:-1] // target_bytes)):
            yield batch.slice(start, end - start)


def iter_block_groups(
    batches: Batches, target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Yield blocks from `iter_text_blocks` in groups of about `target_bytes` bytes.

    Intended for work done once per distinct value. Per-byte and per-word arrays are many times
    larger than their text, so callers build them one block at a time and use the whole group only
    to find duplicate values.
    """
    group: list[pa.RecordBatch] = []
    group_bytes = 0
    for block in iter_text_blocks(batches):
        group.append(block)
        group_bytes += block.nbytes
        if group_bytes >= target_bytes:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the byte offsets of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets. Inverse of `to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class Words:
    """Tokenized texts: word i is `data[starts[i]:ends[i]]`; text t starts at word `offsets[t]`."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, text_offsets = to_bytes(texts)
        in_word = is_word_byte(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = splitmix64(
            uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        )
        long_word_idx = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = uint64_view[self.starts[word_idx] + chunk_offsets]
        chunks &= LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - chunk_offsets, 8)]
        np.add.at(hashes, word_idx, splitmix64(chunks + splitmix64(chunk_offsets)))
        return splitmix64(hashes + sizes.astype(np.uint64))

    def passages(self, first_word: np.ndarray, count: np.ndarray) -> pa.StringArray:
        """Return `count` words starting at each `first_word`, preserving inner whitespace."""
        sizes = self.ends[first_word + count - 1] - self.starts[first_word]
        return from_bytes(
            self.data[concat_ranges(self.starts[first_word], sizes)],
            sizes_to_offsets(sizes),
        )


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word. N-grams that run past a text's end are invalid."""
    hashes = word_hashes.copy()
    for offset in range(1, ngram_size):
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes[:-offset] += word_hashes[offset:]
    return splitmix64(hashes)
