"""Jobs that run the corpus operators on a folder of Parquet tables with production parameters."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from shopmart.llm import (
    boilerplate,
    context_mixing,
    embedding_duplicates,
    importance,
    mixing,
    near_duplicates,
    neighbours,
    personal_data,
    pieces,
    substrings,
    unigrams,
    web_pages,
)
from shopmart.llm.inputs import (
    MIX_CONFIG,
    load_piece_vocabulary,
    read_table,
    read_trusted_ids,
)
from shopmart.operators.skew import adaptive_skew_join
from shopmart.sources.scratch import materialize


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of those marked `certain`."""

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return personal_data.find_personal_data(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        *[
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ],
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen 20-word sequences from each document.

    Returns the total and removed word counts and a digest of the remaining text.
    """
    cleaned = substrings.remove_duplicate_substrings(
        read_table(spark, folder, "documents"), window=20
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's log10 probability under the context-mixing and add-one unigram models.

    One document in seven, chosen by a checksum of its id, is held out of training.
    """
    docs = read_table(spark, folder, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = context_mixing.train(docs.filter(~is_held_out))
    baseline_scores = unigrams.score(docs, model.words.counts).dropDuplicates(["key"])
    return adaptive_skew_join(
        context_mixing.score(docs, model), baseline_scores, "key"
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        (-col("bits") * math.log10(2)).alias("score"),
        "n_bytes",
        "bits_per_byte",
    )


def sampled_segmentations(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Sample two distinct SentencePiece segmentations per document, with a round-trip check."""
    docs = read_table(spark, folder, "documents")
    return pieces.sample_segmentations(docs, load_piece_vocabulary(spark, model))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    schedule = mixing.build_schedule(
        read_table(spark, folder, "documents"), **MIX_CONFIG
    )
    selected_words = F.sum(when(col("is_taken"), col("size")).otherwise(0))
    return (
        schedule.groupBy("row", "doc_id", "size", "source_size", "target", "source")
        .agg(selected_words.alias("taken"))
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours in the full table for each `vec_id` divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(col("vec_id") % 50 == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries, count=5)


def site_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's visible text and remove lines that are boilerplate on its host."""
    pages = read_table(spark, folder, "pages").select(
        "page_id",
        web_pages.extract_host(col("url")).alias("host"),
        web_pages.extract_visible_text(col("html")).alias("text"),
    )
    # Materialize because the operator scans its input twice and HTML stripping dominates the cost.
    stripped = boilerplate.remove_site_boilerplate(
        materialize(pages), col("host"), col("text")
    )
    return stripped.selectExpr(
        "row.page_id", "site as host", "text", "n_lines", "n_dropped"
    )


def minhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents on four-word shingles and flag the ones to keep."""
    components = near_duplicates.components(
        read_table(spark, folder, "documents"), shingle_words=4
    )
    return components.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id as kept"
    )


def quality_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's similarity to the trusted set and flag those kept by resampling."""
    docs = read_table(spark, folder, "documents")
    return importance.resample(docs, read_trusted_ids(spark, folder)).drop("key")


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links at a 0.95 cosine threshold, its component and its keep flag."""
    return embedding_duplicates.find_duplicate_components(
        read_table(spark, folder, "embeddings"), threshold=0.95
    )
