"""A unigram model with add-one (Laplace) smoothing, the baseline for other language models."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10

from shopmart.llm import tokens


def score(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Return `key`, `n_tokens`, `n_known`, `train_tokens` and `base_score` for each row of `docs`.

    Tokens are ASCII-lowercased words plus an end-of-text marker, so null or empty text has one.
    The score is the sum of log10((c + 1) / (N + V + 1)), where c is the token's frequency, N the
    total token count and V the vocabulary size in `counts` (from `tokens.count`). Duplicate rows
    are scored individually.
    """
    total_tokens, vocab_size = counts.agg(
        coalesce(F.sum("uses"), lit(0)), count("*")
    ).first()
    return tokens.sum_token_values(
        docs, counts.withColumn("value", log10(col("uses") + 1))
    ).select(
        "key",
        "n_tokens",
        "n_known",
        lit(total_tokens).cast("long").alias("train_tokens"),
        (
            col("total") - col("n_tokens") * math.log10(total_tokens + vocab_size + 1)
        ).alias("base_score"),
    )
