"""Near-duplicate document detection using a multi-index Hamming join on MinHash signatures.

Documents with identical shingle sets are collapsed into one node. The join connects all nodes
whose signatures are within the scheme's maximum distance. The resulting candidate clusters are
then verified and split using exact Jaccard similarity on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    struct,
)

from shopmart.llm.arrays import Batches, to_list_array, to_numpy, segment_ids
from shopmart.llm.forests import merge_forests
from shopmart.llm.frames import KEY_TYPE, to_keyed_rows, to_keyed_texts
from shopmart.llm.linking import (
    LINKED,
    LINKED_ELSEWHERE,
    UNLINKED,
    PairPredicate,
    build_spanning_edges,
)
from shopmart.llm.signatures import MinHashScheme, compute_shingle_sets
from shopmart.llm.words import iter_text_blocks
from shopmart.operators.skew import find_hot_keys, salted_join
from shopmart.sources.scratch import materialize

# Reject schemes whose false negative rate at the similarity threshold exceeds this limit.
MAX_FALSE_NEGATIVE_RATE = 1e-4

_SKETCH_SCHEMA = f"key {KEY_TYPE}, doc_id long, n_shingles long, fingerprint binary, signature array<long>"


def components(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    scheme: MinHashScheme = MinHashScheme(),
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns `key`, `doc_id`, `n_shingles`, `component_id` and `is_first` for each input row.
    Documents are linked if the Jaccard similarity of their shingle sets is at least `similarity`.
    `component_id` is the component's smallest id, and `is_first` flags its first document by `key`.

    Texts are never truncated. Null texts and texts without words are never linked. Duplicate rows
    get the same result, and different texts with the same id are treated as separate documents.
    Null ids sort last, so `component_id` is null only if all ids in the component are null. Other
    columns are ignored.
    """
    if scheme.miss_chance(similarity) > MAX_FALSE_NEGATIVE_RATE:
        raise ValueError(
            f"{scheme} allows too few errors for a similarity of {similarity}"
        )
    texts = to_keyed_texts(docs)
    compute_sketches = partial(
        _compute_sketches, shingle_words=shingle_words, scheme=scheme
    )
    sketches = materialize(texts.mapInArrow(compute_sketches, _SKETCH_SCHEMA))
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min(struct("key", "doc_id", "n_shingles", "signature")).alias("first"))
        .select("fingerprint", "first.*", monotonically_increasing_id().alias("node"))
    )
    clusters = merge_forests(build_hamming_edges(nodes, scheme))
    roots = merge_forests(
        _verify_candidate_edges(texts, nodes, clusters, shingle_words, similarity)
    )

    nodes_with_root = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    representatives = nodes_with_root.groupBy("root").agg(
        F.min(struct("key", "doc_id")).alias("first")
    )
    labels = salted_join(
        nodes_with_root, representatives, "root", "left", find_hot_keys(roots, "root")
    )
    labels = labels.select("fingerprint", "first")
    representative = coalesce("first", struct("key", "doc_id"))
    return salted_join(sketches, labels, "fingerprint", "left").select(
        "key",
        "doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative["key"] == col("key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one row per component, with all its columns. Exact duplicates are also dropped."""
    representative_keys = (
        components(docs, shingle_words, similarity).filter("is_first").select("key")
    )
    distinct_rows = to_keyed_rows(docs).dropDuplicates(["key"])
    return distinct_rows.join(
        materialize(representative_keys.distinct()), "key", "left_semi"
    ).select("row.*")


def build_hamming_edges(nodes: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Build a spanning forest over all node pairs whose signatures are within `max_distance`."""
    index_keys = scheme.index_keys(nodes)
    shared_groups = (
        index_keys.groupBy("group")
        .agg(count("*").alias("group_rows"))
        .filter("group_rows > 1")
    )
    hot_keys = find_hot_keys(index_keys, "group")
    # Force a sort-merge join: Spark estimates one row per node and would broadcast the exploded keys.
    members = materialize(
        salted_join(index_keys, shared_groups.hint("merge"), "group", "inner", hot_keys)
    )
    # Spark also underestimates each signature array as a single element.
    payloads = nodes.select("node", col("signature").alias("payload")).hint("merge")
    return build_spanning_edges(
        members.withColumn("group_bytes", col("group_rows") * 8 * scheme.chunks),
        hot_keys,
        lambda rows: rows.join(payloads, "node"),
        partial(_make_hamming_predicate, scheme=scheme),
    )


def _make_hamming_predicate(
    rows: pa.RecordBatch, tiles: np.ndarray, scheme: MinHashScheme
) -> PairPredicate:
    """Build a predicate that links pairs within the scheme's maximum Hamming distance.

    Near-duplicates match in most chunks, so an edge is emitted only for the first matching chunk.
    """
    signatures = to_numpy(rows["payload"].flatten()).reshape(-1, scheme.chunks)
    chunk_indices = to_numpy(rows["group"]) % scheme.chunks

    def classify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        distances = scheme.chunk_distances(signatures[left], signatures[right])
        is_first_match = (distances <= scheme.chunk_errors).argmax(
            axis=1
        ) == chunk_indices[left]
        link_status = np.where(is_first_match, LINKED, LINKED_ELSEWHERE)
        return np.where(
            distances.sum(axis=1) <= scheme.max_distance, link_status, UNLINKED
        )

    return classify_pairs


def _compute_sketches(
    batches: Batches, shingle_words: int, scheme: MinHashScheme
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        shingles, offsets = compute_shingle_sets(block["text"], shingle_words)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        signatures = scheme.sign(shingles, offsets).ravel()
        yield pa.record_batch(
            {
                "key": block["key"],
                "doc_id": block["doc_id"],
                "n_shingles": np.diff(offsets),
                "fingerprint": fingerprints,
                "signature": to_list_array(
                    np.arange(len(offsets)) * scheme.chunks, signatures
                ),
            }
        )


def _verify_candidate_edges(
    texts: DataFrame,
    nodes: DataFrame,
    clusters: DataFrame,
    shingle_words: int,
    similarity: float,
) -> DataFrame:
    """Build spanning edges within each candidate cluster using exact Jaccard similarity.

    Texts are never broadcast: duplicates compress so well that file size understates data size.
    """
    cluster_members = clusters.union(clusters.select("root", "root").distinct()).toDF(
        "node", "group"
    )
    candidates = materialize(
        cluster_members.join(nodes.select("node", "key"), "node")
        .join(texts.hint("merge"), "key")
        .selectExpr("group", "node", "text as payload", "octet_length(text) as bytes")
        .dropDuplicates(["node"])
    )
    group_sizes = candidates.groupBy("group").agg(
        count("*").alias("group_rows"), F.sum("bytes").alias("group_bytes")
    )
    hot_keys = find_hot_keys(clusters, "root")
    return build_spanning_edges(
        salted_join(
            candidates.select("group", "node"), group_sizes, "group", "inner", hot_keys
        ),
        hot_keys,
        lambda rows: rows.join(
            candidates.select("node", "payload").hint("merge"), "node"
        ),
        partial(
            _make_jaccard_predicate, shingle_words=shingle_words, similarity=similarity
        ),
    )


def _make_jaccard_predicate(
    rows: pa.RecordBatch, tiles: np.ndarray, shingle_words: int, similarity: float
) -> PairPredicate:
    """Build a predicate that links pairs whose exact Jaccard similarity is at least `similarity`.

    Each shingle set is stored as a bitmask over the shingles that occur more than once in its tile.
    """
    shingles, offsets = compute_shingle_sets(rows["payload"], shingle_words)
    sizes, masks = np.diff(offsets), []
    for start, end in pairwise(tiles):
        _, shingle_ids, counts = np.unique(
            shingles[offsets[start] : offsets[end]],
            return_inverse=True,
            return_counts=True,
        )
        is_shared = (counts > 1)[shingle_ids]
        bit_indices = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
        packed = np.zeros((end - start, bit_indices.max(initial=0) // 8 + 1), np.uint8)
        byte_indices = segment_ids(sizes[start:end])[is_shared] * packed.shape[1] + (
            bit_indices >> 3
        )
        np.add.at(
            packed.ravel(), byte_indices, (1 << (bit_indices & 7)).astype(np.uint8)
        )
        masks += [int.from_bytes(row) for row in packed]
    threshold = Fraction(str(similarity)).limit_denominator(10**6)

    def classify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = zip(left.tolist(), right.tolist())
        intersection = np.fromiter(
            ((masks[a] & masks[b]).bit_count() for a, b in pairs), np.int64
        )
        union = sizes[left] + sizes[right] - intersection
        return np.where(
            intersection * threshold.denominator >= union * threshold.numerator,
            LINKED,
            UNLINKED,
        )

    return classify_pairs
