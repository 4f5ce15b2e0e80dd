"""Corpus pipeline: quality filtering, cleaning, deduplication, source mixing and tokenization.

Each stage is checkpointed as Parquet in the shared checkpoint directory and read back by the next,
so losing an executor only requires recomputing the current stage. All stages except the last
preserve their input columns. See the individual operators for edge-case handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from shopmart.llm import (
    boilerplate,
    importance,
    inputs,
    mixing,
    near_duplicates,
    pieces,
)
from shopmart.sources.scratch import IterationCheckpointer


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Importance-resample towards the trusted documents, dropping documents with no words."""
    return importance.filter_resampled(docs, inputs.read_trusted_ids(spark, sf_dir))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from each document without dropping any rows."""
    stripped = boilerplate.remove_site_boilerplate(
        docs, site=col("source"), text=col("text")
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length("text").cast("long"))
    return stripped.select(row.alias("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the first document per cluster."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources by weight, in training order. Documents may be repeated or omitted."""
    return mixing.mix_sources(docs, **inputs.MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two distinct SentencePiece segmentations per row, or one if only one exists."""
    return pieces.sample_segmentations(docs, inputs.load_piece_vocabulary(spark))


STAGES = [
    ("quality_classifier", select_quality),
    ("line_dedup", drop_boilerplate),
    ("minhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in the folder `sf_dir`."""
    docs = inputs.read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs
