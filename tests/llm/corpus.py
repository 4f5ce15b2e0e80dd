"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
import string

import numpy as np
from pyspark.sql.functions import lit

from shopmart.llm.words import WORD_PATTERN

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for intermediate and output columns.
CLASHING_NAMES = (
    "key row digest count size weight rank score kept node group block site lines spans "
    "n_words target taken _range _salt ids vector id"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text):
    return re.findall(WORD_PATTERN, text or "")


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def generate_text(seed, num_words, vocab_size=5000):
    """Generate synthetic words with a Zipf-like distribution: lower word IDs are more frequent."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri po".split()
    word_ids = [int(vocab_size ** rng.random()) for _ in range(num_words)]
    return " ".join(
        "".join(syllables[int(digit)] for digit in f"{word_id:o}")
        for word_id in word_ids
    )


def make_documents_df(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    records = [
        (
            row[0],
            row[1],
            "en",
            row[2] if len(row) > 2 else "web",
            row[1] and len(row[1]) or 0,
        )
        for row in rows
    ]
    return spark.createDataFrame(records, DOCUMENT_SCHEMA).repartition(partitions)


def with_clashing_columns(df):
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def make_embeddings_df(spark, rows):
    """Create a DataFrame from (vec_id, vector) rows."""
    records = [
        (vec_id, v.tolist() if isinstance(v, np.ndarray) else v) for vec_id, v in rows
    ]
    return spark.createDataFrame(records, "vec_id long, embedding array<float>")


def make_invalid_vectors(dim):
    ones = [1.0] * (dim - 1)
    return [
        None,
        [],
        [0.0] * dim,
        [None, *ones],
        [np.nan, *ones],
        [np.inf, *ones],
        ones,
    ]


def cosine_matrix(vectors):
    unit_vectors = (
        vectors.astype(np.float64)
        / np.linalg.norm(vectors.astype(np.float64), axis=1)[:, None]
    )
    return unit_vectors @ unit_vectors.T


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
