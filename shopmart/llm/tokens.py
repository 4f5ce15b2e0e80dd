"""Corpus token counts and per-document sums of token values.

Tokens are ASCII-lowercased words plus an end-of-text marker, so null or empty text has one token.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from shopmart.llm.arrays import (
    Batches,
    to_list_array,
    to_numpy,
    release_unused,
    segment_sums,
)
from shopmart.llm.frames import KEY_TYPE, to_keyed_texts
from shopmart.llm.words import iter_block_groups
from shopmart.operators.skew import adaptive_skew_join
from shopmart.sources.scratch import materialize, materialized

# Maximum number and byte length of frequent tokens to broadcast. All other tokens are joined.
BROADCAST_TOKENS = 1 << 18
BROADCAST_TOKEN_BYTES = 64

_BLOCK_BYTES = 16 << 20


def count(docs: DataFrame) -> DataFrame:
    """Materialize each distinct `token` and its frequency (`uses`), counting duplicate rows."""
    return materialize(
        to_keyed_texts(docs)
        .select("text")
        .mapInArrow(_count_tokens, "token string, uses long")
        .groupBy("token")
        .agg(F.sum("uses").alias("uses"))
    )


def sum_token_values(docs: DataFrame, values: DataFrame) -> DataFrame:
    """Return each row's `key`, `n_tokens`, `n_known` tokens found in `values`, and value `total`.

    `values` has one row per `token`, with its `value` and frequency (`uses`).
    """
    with materialized(
        _score_frequent_tokens(to_keyed_texts(docs), values)
    ) as partial_scores:
        rare_scores = (
            partial_scores.select("row", explode("rare").alias("token"))
            .join(values, "token")
            .groupBy("row")
            .agg(F.count("*").alias("rare_known"), F.sum("value").alias("rare_total"))
        )
        return materialize(
            adaptive_skew_join(
                partial_scores.drop("rare"), rare_scores, "row"
            ).selectExpr(
                "key",
                "n_tokens",
                "known + ifnull(rare_known, 0) as n_known",
                "total + ifnull(rare_total, 0) as total",
            )
        )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Tokenize texts, appending a space so the split yields an empty end-of-text token."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    return pc.ascii_split_whitespace(pc.ascii_lower(pc.ascii_ltrim_whitespace(padded)))


def _count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
    for blocks in iter_block_groups(batches, _BLOCK_BYTES):
        token_arrays = (_tokenize(block["text"]).flatten() for block in blocks)
        tokens, counts = pa.chunked_array(token_arrays).value_counts().flatten()
        release_unused()
        yield pa.record_batch({"token": tokens, "uses": counts})


def _select_frequent_tokens(counts: DataFrame) -> DataFrame:
    """Select up to BROADCAST_TOKENS tokens by log-frequency bucket (a few hundred at most)."""
    short_tokens = counts.filter(octet_length("token") <= BROADCAST_TOKEN_BYTES)
    frequency_bucket = floor(8 * log2("uses"))
    n_tokens = 0
    for bucket, bucket_size in sorted(
        short_tokens.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        n_tokens += bucket_size
        if n_tokens > BROADCAST_TOKENS:
            return short_tokens.filter(frequency_bucket > bucket)
    return short_tokens


def _score_frequent_tokens(texts: DataFrame, values: DataFrame) -> DataFrame:
    """Score frequent tokens by broadcast lookup, so the join on `rare` tokens has no hot keys."""
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        _select_frequent_tokens(values).drop("uses").toArrow()
    )

    def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        frequent_tokens = (
            broadcast_lookup.value["token"].combine_chunks().cast(pa.string())
        )
        token_values = np.append(broadcast_lookup.value["value"].to_numpy(), 0)
        for blocks in iter_block_groups(batches, _BLOCK_BYTES):
            yield from _score_blocks(blocks, frequent_tokens, token_values)
            release_unused()

    schema = (
        f"key {KEY_TYPE}, n_tokens long, known long, total double, rare array<string>"
    )
    return texts.mapInArrow(score_partition, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _score_blocks(
    blocks: Sequence[pa.RecordBatch],
    frequent_tokens: pa.Array,
    token_values: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    tokenized = [_tokenize(block["text"]) for block in blocks]
    # Look up all blocks at once, because each call rebuilds the hash table of frequent tokens.
    token_ids = pc.index_in(
        pa.chunked_array(tokens.flatten() for tokens in tokenized),
        value_set=frequent_tokens,
    )
    for block, tokens in zip(blocks, tokenized):
        offsets = to_numpy(tokens.offsets).astype(np.int64)
        block_token_ids = to_numpy(token_ids[: offsets[-1]].fill_null(-1))
        token_ids = token_ids[offsets[-1] :]
        rare_idx = np.flatnonzero(block_token_ids < 0)
        rare_offsets = np.searchsorted(rare_idx, offsets)
        yield pa.record_batch(
            {
                "key": block["key"],
                "n_tokens": np.diff(offsets),
                "known": np.diff(offsets - rare_offsets),
                "total": segment_sums(token_values[block_token_ids], offsets),
                "rare": to_list_array(rare_offsets, tokens.flatten().take(rare_idx)),
            }
        )
