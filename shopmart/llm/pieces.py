"""SentencePiece encoding and decoding, with segmentations sampled without replacement.

Training on several segmentations of a text makes a model robust to tokenization (Kudo,
"Subword Regularization", 2018). Inclusion probabilities provide importance weights, so a weighted
sum over the samples estimates the expectation over all segmentations (Kool et al., "Stochastic
Beams", 2019).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from shopmart.llm.arrays import (
    Batches,
    to_list_array,
    splitmix64,
    to_numpy,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)
from shopmart.llm.frames import to_keyed_texts
from shopmart.llm.lattice import Lattice, PieceTrie, Vocabulary, sample_gumbel_top_k
from shopmart.llm.words import from_bytes, iter_text_blocks, to_bytes
from shopmart.sources.files import read_bytes

_SPACE_MARKER = "▁"
_SAMPLE_SCHEMA = (
    "doc_id long, sample int, ids array<int>, log_probability double, perturbed double, "
    "log_inclusion double, round_trip boolean"
)


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a SentencePiece model with byte fallback from any path that Spark can read.

    Unigram scores are log-probabilities and are used unchanged. BPE scores only rank the pieces
    by frequency, so the ranks are converted to probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_proto=read_bytes(spark, path))
    ids = list(range(len(model)))
    byte_pieces = np.array(
        [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    )
    if not all(model.is_byte(byte_pieces.tolist())):
        raise ValueError(f"{path} has no byte fallback, so it cannot encode every text")
    special_piece_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    matchable = ~np.any(
        [is_special(ids) for is_special in special_piece_checks], axis=0
    )
    surfaces = [
        piece.replace(_SPACE_MARKER, " ").encode() if is_text else b""
        for piece, is_text in zip(model.id_to_piece(ids), matchable)
    ]
    for byte, piece in enumerate(byte_pieces):
        surfaces[piece] = bytes([byte])

    scores = np.array(model.get_score(ids))[matchable]
    if np.array_equal(scores, np.rint(scores)):
        ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
        scores = -np.log(ranks * (1 / ranks).sum())
    log_weights = np.full(len(ids), scores.min())
    log_weights[matchable] = scores
    prefix = " " if model.encode("a", out_type=str)[0].startswith(_SPACE_MARKER) else ""
    return Vocabulary(tuple(surfaces), log_weights, matchable, byte_pieces, prefix)


def sample_segmentations(
    docs: DataFrame, vocabulary: Vocabulary, samples: int = 2, seed: int = 0
) -> DataFrame:
    """Sample `samples` distinct segmentations of each full text, or all of them if fewer exist.

    Returns `doc_id`, `sample` (1-based), the piece `ids`, their `log_probability`, its Gumbel
    `perturbed` value, the `log_inclusion` probability, and `round_trip`, which checks that the
    ids decode to the input text. Text is not normalized, so this should always be true. No
    shuffle is required.

    Sampling is deterministic given `seed`, the id and the text, so task retries and duplicate rows
    produce the same samples. A null or empty text yields one sample with empty `ids`. `doc_id` may
    be null, and other columns are ignored.
    """
    if samples < 1:
        raise ValueError("at least one sample is needed")

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        trie = None
        surfaces = pa.array(vocabulary.surfaces)
        for block in iter_text_blocks(batches):
            trie = trie or PieceTrie(vocabulary)
            yield _sample_block(block, trie, surfaces, samples)

    row_seed = xxhash64("key", lit(seed)).alias("seed")
    return (
        to_keyed_texts(docs)
        .select("doc_id", "text", row_seed)
        .mapInArrow(encode_batches, _SAMPLE_SCHEMA)
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text. A null array decodes to null.

    Control, unknown, null and out-of-range ids are skipped. Invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batch(column: pa.Array) -> pa.Array:
        byte_strings = _decode_pieces(column, pa.array(vocabulary.surfaces)).to_pylist()
        texts = [
            raw.decode(errors="replace").removeprefix(vocabulary.prefix)
            for raw in byte_strings
        ]
        return pa.array(texts, pa.string(), mask=to_numpy(column.is_null()))

    return arrow_udf(decode_batch, "string")(ids)


def _decode_pieces(ids: pa.ListArray, surfaces: pa.BinaryArray) -> pa.BinaryArray:
    flat_ids = to_numpy(ids.flatten().fill_null(-1))
    valid_ids = pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(surfaces)))
    data, offsets = to_bytes(surfaces.take(valid_ids))
    row_offsets = sizes_to_offsets(to_numpy(ids.value_lengths().fill_null(0)))
    return from_bytes(data, offsets[row_offsets]).cast(pa.binary())


def _sample_block(
    block: pa.RecordBatch, trie: PieceTrie, surfaces: pa.BinaryArray, samples: int
) -> pa.RecordBatch:
    texts = block["text"].cast(pa.string())
    prefixed = pc.binary_join_element_wise(trie.vocabulary.prefix, texts, "")
    texts = pc.if_else(pc.equal(texts, ""), texts, prefixed).cast(pa.binary())
    lattice = Lattice(trie, texts)
    seeds = splitmix64(to_numpy(block["seed"]))
    walks = [
        lattice.walk(seeds + np.uint64(sample_idx)) for sample_idx in range(samples)
    ]
    results = [
        sample_gumbel_top_k(lattice, text_idx, walks, seed)
        for text_idx, seed in enumerate(seeds.tolist())
    ]

    all_samples = [sample for text_samples, _ in results for sample in text_samples]
    sample_counts = np.array([len(text_samples) for text_samples, _ in results])
    pieces = lattice.piece.take(
        np.concatenate([sample.edges for sample in all_samples])
    )
    ids = to_list_array(
        sizes_to_offsets([len(sample.edges) for sample in all_samples]), pieces
    )
    log_probability = np.array([sample.log_probability for sample in all_samples])
    thresholds = np.repeat([threshold for _, threshold in results], sample_counts)
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(segment_ids(sample_counts)),
            "sample": concat_ranges(1, sample_counts).astype(np.int32),
            "ids": ids,
            "log_probability": log_probability,
            "perturbed": [sample.perturbed for sample in all_samples],
            "log_inclusion": _log_inclusion_probability(log_probability - thresholds),
            "round_trip": pc.equal(
                _decode_pieces(ids, surfaces), texts.take(segment_ids(sample_counts))
            ),
        }
    )


def _log_inclusion_probability(margin: np.ndarray) -> np.ndarray:
    """Compute log P(Gumbel + margin > 0), approximated by `margin` for very negative margins."""
    return np.where(
        margin < -40, margin, np.log(-np.expm1(-np.exp(np.clip(margin, -40, 40))))
    )
