"""Input readers and the production mix configuration shared by the corpus jobs and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopmart.llm.lattice import Vocabulary
from shopmart.llm.pieces import load_vocabulary

# Weights 5, 2 and 1 are assigned to sources round-robin. The budget is 150% of the total word
# count, and each document appears at most twice.
MIX_CONFIG = {"weights": (5, 2, 1), "budget": 1.5, "epochs": 2}
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def read_trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids of documents labelled as high quality and not labelled as toxic."""
    labels = read_table(spark, folder, "labels")
    return labels.filter("quality = 1 and toxic is distinct from 1").select("doc_id")


def load_piece_vocabulary(
    spark: SparkSession, model_path: str | None = None
) -> Vocabulary:
    """Load a SentencePiece vocabulary from `model_path`, or the default model in TOKENIZER_DIR."""
    path = (
        model_path
        or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{SENTENCEPIECE_MODEL}"
    )
    return load_vocabulary(spark, path)
