"""Near-duplicate embedding detection using range search on a robust-pruned proximity graph.

Identical vectors are deduplicated into one node, and each node is assigned to its nearest cluster
shards. A pruned graph is built per shard, and each node's adjacency lists are merged. Each node
then searches its shards starting from their medoids, expands the search while it stays in range,
and verifies the candidates in double precision. Tasks return counts and spanning forests instead
of the matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shopmart.llm.arrays import (
    Batches,
    to_list_array,
    to_numpy,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    union_sets,
)
from shopmart.llm.forests import merge_forests
from shopmart.llm.frames import bounded_sample
from shopmart.llm.pruned_graph import (
    expand_range,
    greedy_search,
    medoid,
    robust_prune,
    find_similar_edges,
)
from shopmart.llm.vectors import (
    validate_vectors,
    chunks,
    paired_cosines,
    to_matrix,
    to_scaled_matrix,
    l2_normalize,
)
from shopmart.operators.skew import find_hot_keys, salted_join
from shopmart.sources.scratch import materialize

# Target rows per shard, and per block when an oversized shard is split.
SHARD_ROWS = 768
BLOCK_ROWS = 2048

_ROUNDING_TOLERANCE = 1e-4


def find_duplicate_components(
    embeddings: DataFrame,
    threshold: float = 0.95,
    overlap: int = 6,
    recall: float = 0.98,
    sample_rows: int = 32_768,
    audit_rows: int = 1000,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id`, `kept` and `audited_recall` for each input row.

    Two rows are linked if the search finds that their cosine similarity is at least `threshold`.
    Each component is labelled with its smallest id, and that row is kept. Shard centroids are
    fitted on at most `sample_rows` vectors, but all vectors are indexed. Recall is estimated
    against brute-force neighbour counts for up to `audit_rows` vectors. While the estimate is
    below `recall`, the search is retried with `overlap` (shards per node) doubled.

    Vectors that are null, zero, of an unexpected dimension or contain non-finite values have no
    links. Duplicate rows and rows with a null id each count as a separate vector. A row with a
    null id never labels a component and is never kept. Other columns are ignored.
    """
    validated, dim = validate_vectors(embeddings)
    hashes = [xxhash64(lit(seed), "vector").alias(f"hash_{seed}") for seed in (0, 1)]
    fingerprinted = validated.withColumn("fingerprint", struct(hashes))
    nodes = materialize(
        fingerprinted.filter("vector is not null")
        .groupBy("fingerprint")
        .agg(
            first("vector").alias("vector"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    sample = (
        bounded_sample(nodes, "fingerprint", sample_rows).select("vector").toArrow()
    )
    num_shards = nodes.count() * overlap / SHARD_ROWS
    codebooks = _fit_codebooks(
        l2_normalize(to_scaled_matrix(sample["vector"], dim)), num_shards, threshold
    )
    exact_counts = _find_exact_neighbours(nodes, dim, threshold, audit_rows)
    while True:
        search_results = materialize(
            _search_shards(
                _build_shard_graphs(nodes, codebooks, overlap), dim, threshold
            )
        )
        audited_recall = _estimate_recall(search_results, exact_counts)
        if audited_recall >= recall or overlap >= math.prod(map(len, codebooks)):
            break
        overlap *= 2

    link_counts = search_results.groupBy("node").agg(F.sum("links").alias("links"))
    roots = merge_forests(search_results.select("node", "root"))
    nodes_with_roots = (
        nodes.join(link_counts, "node", "left")
        .join(roots, "node", "left")
        .select(
            "fingerprint",
            "first_id",
            coalesce("root", "node").alias("root"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    component_labels = nodes_with_roots.groupBy("root").agg(
        F.min("first_id").alias("name")
    )
    component_id = coalesce("name", "vec_id")
    labelled_nodes = salted_join(
        nodes_with_roots, component_labels, "root", "left", find_hot_keys(roots, "root")
    )
    return salted_join(fingerprinted, labelled_nodes, ["fingerprint"], "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
        lit(audited_recall).alias("audited_recall"),
    )


def _fit_codebooks(
    sample: np.ndarray, num_shards: float, threshold: float
) -> list[np.ndarray]:
    """Fit k-means centroids for each half of the dimensions. Each pair of centroids is a shard.

    This lets a sample of thousands of vectors define millions of shards. Initial centroids are
    farther apart than the linking distance, to avoid splitting a dense cluster of near-duplicates.
    """
    max_centroids = math.ceil(math.sqrt(num_shards))
    codebooks = []
    for subvectors in np.array_split(sample, 2, axis=1):
        centroids, candidates = [], subvectors
        while len(candidates) and len(centroids) < max_centroids:
            centroids.append(candidates[0].copy())
            candidates = candidates[
                ((candidates - centroids[-1]) ** 2).sum(axis=1) > 2 - 2 * threshold
            ]
        centroids = np.array(centroids or [np.zeros(subvectors.shape[1])])
        for _ in range(5):
            assignments = _nearest_centres(subvectors, centroids, 1)[0][:, 0]
            np.add.at(centroids, assignments, subvectors)
            centroids /= 1 + np.bincount(assignments, minlength=len(centroids))[:, None]
        codebooks.append(centroids)
    return codebooks


def _nearest_centres(
    points: np.ndarray, centroids: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    """Return the indices and squared distances of each point's `count` nearest centroids.

    The distances omit the point's squared norm, which does not affect the ranking.
    """
    count = min(count, len(centroids))
    indices = np.empty((len(points), count), np.int64)
    distances = np.empty((len(points), count))
    for chunk in chunks(len(points), 1024):
        squared_distances = (centroids**2).sum(axis=1) - 2 * points[chunk] @ centroids.T
        indices[chunk] = np.argpartition(squared_distances, count - 1)[:, :count]
        distances[chunk] = np.take_along_axis(squared_distances, indices[chunk], axis=1)
    return indices, distances


def _build_shard_graphs(
    nodes: DataFrame, codebooks: list[np.ndarray], overlap: int
) -> DataFrame:
    """Return one row per node and shard, with its `block` and its `neighbours` across all shards."""
    dim = sum(centroids.shape[1] for centroids in codebooks)

    def assign_shards(vectors: pa.Array) -> pa.Array:
        halves = np.array_split(l2_normalize(to_scaled_matrix(vectors, dim)), 2, axis=1)
        (first_codes, first_distances), (second_codes, second_distances) = (
            _nearest_centres(subvectors, centroids, overlap)
            for subvectors, centroids in zip(halves, codebooks)
        )
        shards = (
            first_codes[:, :, None] * len(codebooks[1]) + second_codes[:, None]
        ).reshape(len(vectors), -1)
        distances = (first_distances[:, :, None] + second_distances[:, None]).reshape(
            len(vectors), -1
        )
        top_shards = np.take_along_axis(
            shards, np.argsort(distances)[:, :overlap], axis=1
        )
        return to_list_array(
            np.arange(len(vectors) + 1) * top_shards.shape[1], top_shards.ravel()
        )

    def build_block_graph(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        source, target = robust_prune(
            l2_normalize(to_scaled_matrix(block["vector"], dim)).astype(np.float32)
        )
        offsets = sizes_to_offsets(np.bincount(source, minlength=len(block)))
        ids = to_numpy(block["node"])
        return pa.table({"node": ids, "out": to_list_array(offsets, ids[target])})

    shards = arrow_udf(assign_shards, "array<long>")("vector").alias("shards")
    members = materialize(nodes.select("node", "vector", "copies", shards))
    members = members.withColumn("shard", explode("shards"))
    block_counts = members.groupBy("shard").agg(
        ceil(F.count("*") / BLOCK_ROWS).alias("blocks")
    )
    members = salted_join(
        members, materialize(block_counts), "shard", "inner"
    ).withColumn("block", pmod(xxhash64("vector"), col("blocks")))
    merged_neighbours = (
        members.select("shard", "block", "node", "vector")
        .groupBy("shard", "block")
        .applyInArrow(build_block_graph, "node long, out array<long>")
        .groupBy("node")
        .agg(array_distinct(flatten(collect_list("out"))).alias("neighbours"))
    )
    return members.join(materialize(merged_neighbours), "node")


def _search_shards(members: DataFrame, dim: int, threshold: float) -> DataFrame:
    """Run a range search for each member over its own block and the earlier blocks of its shard."""

    def search(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return _search_tile(tile, *(part.as_py() for part in key), dim, threshold)

    return (
        members.withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("searched", least("block", "other"))
        .withColumn("asking", greatest("block", "other"))
        .groupBy("shard", "searched", "asking")
        .applyInArrow(search, "node long, root long, partners long, links long")
    )


def _search_tile(
    tile: pa.Table,
    shard: int,
    index_block: int,
    query_block: int,
    dim: int,
    threshold: float,
) -> pa.Table:
    """Search `index_block` for the neighbours of each node in `query_block`.

    A pair is counted only in the lowest shard its nodes share, so counts can be summed across tiles.
    """
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    ids, block, copies = (to_numpy(tile[name]) for name in ("node", "block", "copies"))
    vectors = to_scaled_matrix(tile["vector"], dim)
    unit_vectors = l2_normalize(vectors).astype(np.float32)
    shards = to_matrix(tile["shards"], len(tile["shards"][0]))
    index_vectors = unit_vectors[block == index_block]
    query_rows = np.flatnonzero(block == query_block)
    root = np.arange(len(ids))
    neighbour_counts = np.zeros_like(ids)
    link_counts = np.zeros_like(ids)
    # A path that approaches its target monotonically stays within twice the radius of the query.
    expansion_threshold = (
        math.cos(min(2 * math.acos(threshold), math.pi)) - _ROUNDING_TOLERANCE
    )

    if len(index_vectors):
        adjacency = _build_adjacency(tile.slice(0, len(index_vectors)))
        entry_point = medoid(index_vectors)
        reversible_edges = find_similar_edges(
            index_vectors, adjacency, expansion_threshold
        )
        for chunk in chunks(len(query_rows), 256):
            chunk_rows = query_rows[chunk]
            seeds = greedy_search(
                index_vectors, adjacency, entry_point, unit_vectors[chunk_rows]
            )
            if index_block == query_block:
                seeds = np.column_stack([seeds, chunk_rows])
            query_idx, right = expand_range(
                index_vectors,
                adjacency,
                reversible_edges,
                seeds,
                unit_vectors[chunk_rows],
                expansion_threshold,
            )
            left = chunk_rows[query_idx]
            left, right = left[left > right], right[left > right]
            is_match = paired_cosines(vectors, vectors, (left, right)) >= threshold
            left, right = left[is_match], right[is_match]
            root = union_sets(root, left, right)

            is_lowest_shard = np.ones(len(left), bool)
            for left_shard in shards[left].T:
                is_lowest_shard &= (left_shard >= shard) | (
                    shards[right] != left_shard[:, None]
                ).all(axis=1)
            for source, target in (
                (left[is_lowest_shard], right[is_lowest_shard]),
                (right[is_lowest_shard], left[is_lowest_shard]),
            ):
                np.add.at(neighbour_counts, source, 1)
                np.add.at(link_counts, source, copies[target])
    result = pa.table(
        {
            "node": ids,
            "root": ids[root],
            "partners": neighbour_counts,
            "links": link_counts,
        }
    )
    return result.filter((neighbour_counts > 0) | (ids != ids[root]))


def _build_adjacency(block: pa.Table) -> np.ndarray:
    """Map neighbour ids to row indices in a block sorted by `node`, dropping cross-block edges."""
    ids = to_numpy(block["node"])
    neighbours = block["neighbours"].combine_chunks()
    source = segment_ids(to_numpy(neighbours.value_lengths()))
    target = to_numpy(neighbours.flatten())
    in_block = np.isin(target, ids)
    degrees = np.bincount(source[in_block], minlength=len(ids))
    adjacency = np.tile(np.arange(len(ids))[:, None], max(degrees.max(), 1))
    adjacency[source[in_block], concat_ranges(0, degrees)] = np.searchsorted(
        ids, target[in_block]
    )
    return adjacency


def _find_exact_neighbours(
    nodes: DataFrame, dim: int, threshold: float, audit_rows: int
) -> DataFrame:
    """Count each sampled node's in-range neighbours by brute force, omitting nodes with none."""
    sample = bounded_sample(nodes, "fingerprint", audit_rows, seed=1).toArrow()
    ids = to_numpy(sample["node"])
    sample_vectors = l2_normalize(to_scaled_matrix(sample["vector"], dim)).T

    def count_neighbours(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(ids), np.int64)
        for batch in batches:
            for chunk in chunks(len(batch), 2048):
                in_range = (
                    l2_normalize(to_scaled_matrix(batch["vector"][chunk], dim))
                    @ sample_vectors
                    >= threshold
                )
                counts += (
                    in_range & (to_numpy(batch["node"][chunk])[:, None] != ids)
                ).sum(axis=0)
        yield pa.record_batch({"node": ids, "expected": counts}).filter(counts > 0)

    counts = nodes.select("node", "vector").mapInArrow(
        count_neighbours, "node long, expected long"
    )
    return materialize(counts.groupBy("node").agg(F.sum("expected").alias("expected")))


def _estimate_recall(search_results: DataFrame, partners: DataFrame) -> float:
    """Return recall averaged per audited node, so large clusters do not mask misses in small ones."""
    per_node = partners.join(search_results, "node", "left").groupBy("node", "expected")
    node_recall = per_node.agg(expr("ifnull(sum(partners), 0) / expected as share"))
    return node_recall.agg(coalesce(avg("share"), lit(1.0))).first()[0]
