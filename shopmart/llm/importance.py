"""Select high-quality documents by importance resampling.

Two bag-of-n-grams models are fitted on hashed unigrams, bigrams and word suffixes, one on a trusted
target set and one on the raw corpus. A document's importance weight is its likelihood ratio under
the two models, and the Gumbel top-k trick performs weighted sampling without replacement. See Xie
et al., "Data Selection for Language Models via Importance Resampling" (2023).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from shopmart.llm.arrays import Batches, splitmix64, to_numpy, segment_sums
from shopmart.llm.frames import (
    KEY_TYPE,
    bounded_sample,
    to_keyed_rows,
    to_keyed_texts,
    sum_partition_vectors,
    with_running_totals,
)
from shopmart.llm.words import Words, ngram_hashes, iter_text_blocks
from shopmart.sources.scratch import materialize

# Pseudo-count, in target n-grams, that smooths each bucket's ratio towards 1.
PRIOR_COUNT = 5.0


def resample(
    docs: DataFrame,
    target_ids: DataFrame,
    sample_size: int | None = None,
    min_ratio: float = 0.75,
    nominal_words: int = 256,
    seed: int = 0,
    bucket_bits: int = 20,
    max_target_rows: int = 500_000,
) -> DataFrame:
    """Score documents against a target set and flag those selected by importance resampling.

    Returns `key`, `doc_id`, `log_weight`, `perturbed`, `rank` (by `perturbed`) and `kept` per row.

    The target set is the documents whose `doc_id` is in `target_ids`. At most `max_target_rows`
    ids are sampled by hash and broadcast; the raw model is fitted on the full corpus. Log ratios
    are normalized to a length of `nominal_words` so that long texts do not dominate both ends of
    the ranking. The top `sample_size` ranks are kept. This defaults to the number of documents
    whose words are on average at least `min_ratio` times as likely under the target model.

    Texts that are null or have no words get a null weight and are never kept. If there is no
    target text, all weights are 1 and all other documents are kept by default. Rows with the same
    id and text share one random draw and one rank. A null id is never in the target set, and
    other columns are ignored.
    """
    ids = target_ids.select(col("doc_id").cast("long")).dropna().distinct()
    ids = materialize(bounded_sample(ids, "doc_id", max_target_rows))
    texts = (
        to_keyed_texts(docs)
        .join(broadcast(ids.withColumn("is_target", lit(True))), "doc_id", "left")
        .fillna({"is_target": False})
    )
    log_ratios = _fit_log_ratios(texts, 1 << bucket_bits)
    weighted = materialize(_compute_log_weights(texts, log_ratios, nominal_words))

    uniform = (shiftrightunsigned(xxhash64("key", lit(seed)), 12) + 0.5) * 2.0**-52
    candidates = (
        weighted.groupBy("key").agg(F.max("log_weight").alias("log_weight")).dropna()
    )
    if sample_size is None:
        min_log_weight = nominal_words * math.log(min_ratio)
        sample_size = candidates.filter(col("log_weight") >= min_log_weight).count()
    perturbed = candidates.select(
        "key", (col("log_weight") - log(-log(uniform))).alias("perturbed")
    )
    ranked = with_running_totals(
        perturbed, [desc("perturbed"), "key"], {"rank": lit(1)}
    )
    return weighted.join(ranked, "key", "left").withColumn(
        "kept", coalesce(col("rank") <= sample_size, lit(False))
    )


def filter_resampled(
    docs: DataFrame, target_ids: DataFrame, sample_size: int | None = None
) -> DataFrame:
    """Return the rows of `docs` that `resample` keeps, with all their columns."""
    rejected = (
        resample(docs, target_ids, sample_size)
        .filter("not kept")
        .select("key")
        .distinct()
    )
    return (
        to_keyed_rows(docs)
        .join(materialize(rejected), "key", "left_anti")
        .select("row.*")
    )


def _hash_features(
    block: pa.RecordBatch, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's unigram, bigram and suffix hash buckets, and each text's word offset.

    The suffix is the last two bytes, which capture all-caps text and symbols even in unseen words.
    Features of target documents are offset by `num_buckets` into a second range of buckets.
    """
    words = Words.of(block["text"])
    unigrams = words.hashes()
    bigrams = ngram_hashes(unigrams, 2)
    last_word_idx = words.offsets[1:][words.counts > 0] - 1
    bigrams[last_word_idx] = ~unigrams[last_word_idx]
    penultimate_bytes = words.data[np.maximum(words.ends - 2, words.starts)].astype(
        np.int64
    )
    suffixes = splitmix64(penultimate_bytes << 8 | words.data[words.ends - 1])
    bucket_offset = np.repeat(to_numpy(block["is_target"]) * num_buckets, words.counts)
    hashes = np.stack([unigrams, bigrams, suffixes]).view(np.int64)
    return (hashes & (num_buckets - 1)) + bucket_offset, words.offsets


def _fit_log_ratios(texts: DataFrame, num_buckets: int) -> np.ndarray:
    """Estimate log(target probability / raw probability), indexed by `_hash_features` bucket.

    Uses leave-one-out counts. Otherwise every rare n-gram would bias the score upwards for a
    target document and downwards for any other.
    """

    def count_features(batches: Batches) -> np.ndarray:
        counts = np.zeros(2 * num_buckets, np.int64)
        for block in iter_text_blocks(batches):
            np.add.at(counts, _hash_features(block, num_buckets)[0].ravel(), 1)
        return counts

    counts = sum_partition_vectors(
        texts.select("text", "is_target"), count_features, 2 * num_buckets
    )
    target = counts[num_buckets:]
    raw = counts[:num_buckets] + counts[num_buckets:]
    expected = np.maximum(raw - 1, 0) * (target.sum() / max(raw.sum(), 1))
    observed = np.stack([target, np.maximum(target - 1, 0)])
    return (
        np.log((observed + PRIOR_COUNT) / (expected + PRIOR_COUNT))
        .astype(np.float32)
        .ravel()
    )


def _compute_log_weights(
    texts: DataFrame, log_ratios: np.ndarray, nominal_words: int
) -> DataFrame:
    ratios_bc = texts.sparkSession.sparkContext.broadcast(log_ratios)

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            buckets, offsets = _hash_features(block, len(ratios_bc.value) // 2)
            totals = segment_sums(ratios_bc.value.take(buckets).sum(axis=0), offsets)
            word_counts = np.diff(offsets)
            weights = pa.array(
                totals * nominal_words / np.maximum(word_counts, 1),
                mask=word_counts == 0,
            )
            yield block.select(["key", "doc_id"]).append_column("log_weight", weights)

    return texts.mapInArrow(
        score_batches, f"key {KEY_TYPE}, doc_id long, log_weight double"
    )
