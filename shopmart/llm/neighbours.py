"""Approximate nearest neighbour search by cosine similarity, using learned partitions.

The k-NN graph of a sample is split into balanced partitions, and a small classifier is trained to
predict the partitions of a vector's neighbours. Each row is assigned to its top-scoring partition,
and each query is scored exactly against the rows in its top few. See Dong et al., "Learning Space
Partitions for Nearest Neighbor Search" (2020). The number of probes is calibrated empirically.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from shopmart.llm.arrays import (
    Batches,
    to_list_array,
    to_numpy,
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from shopmart.llm.frames import bounded_sample
from shopmart.llm.vectors import (
    validate_vectors,
    chunks,
    paired_cosines,
    to_scaled_matrix,
    l2_normalize,
)
from shopmart.sources.scratch import materialize

BLOCK_ROWS = 8192
BLOCK_QUERIES = 16_384

_GRAPH_DEGREE = 10
_SAMPLE_ROWS_PER_PART = 32
_MAX_IMBALANCE = 1.1
_MATCH_SCHEMA = "query_id long, vec_id long, part int, score double"


@dataclass(frozen=True)
class Router:
    """A softmax classifier that routes L2-normalized vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    def scores(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return (
            l2_normalize(to_scaled_matrix(vectors, len(self.weights))) @ self.weights
            + self.bias
        )

    def ranking(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return np.argsort(-self.scores(vectors), axis=1, kind="stable")


@dataclass(frozen=True)
class PartitionIndex:
    """The router, the valid `rows` (`vec_id`, `vector`, `part`) and the row count per partition."""

    router: Router
    rows: DataFrame
    sizes: np.ndarray


def build_index(embeddings: DataFrame, sample_rows: int = 10_000) -> PartitionIndex:
    """Index all rows, training the router on a sample of at most `sample_rows` rows.

    Rows with a null id or an invalid vector are dropped. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Other columns are ignored.
    """
    vectors, dim = _deduplicate_vectors(embeddings)
    sample = bounded_sample(vectors, "vec_id", sample_rows).toArrow()["vector"]
    sample = np.unique(
        l2_normalize(to_scaled_matrix(sample, dim)).astype(np.float32), axis=0
    )
    num_partitions = min(
        math.isqrt(vectors.count()), len(sample) // _SAMPLE_ROWS_PER_PART
    )
    if num_partitions > 1:
        graph = _build_knn_graph(sample)
        router = _train_router(
            sample,
            graph,
            partition_graph(sample, graph, num_partitions),
            num_partitions,
        )
    else:
        router = Router(np.zeros((dim, 1)), np.zeros(1))

    def predict_partition(column: pa.Array) -> pa.Array:
        return pa.array(router.scores(column).argmax(axis=1), pa.int32())

    rows = materialize(
        vectors.withColumn("part", arrow_udf(predict_partition, "int")("vector"))
    )
    return PartitionIndex(
        router, rows, _count_rows_per_partition(rows, len(router.bias))
    )


def search(
    index: PartitionIndex,
    queries: DataFrame,
    count: int = 5,
    recall: float = 0.97,
    audit_queries: int = 500,
) -> DataFrame:
    """Find the `count` approximate nearest neighbours of each query.

    Returns `query_id`, `rank`, `vec_id` and the exact cosine `score`. The row with the query's own
    id is excluded, ties are broken by the smaller id, and all candidates are returned if there are
    fewer than `count`. Queries are validated and deduplicated like the rows in `build_index`.

    Up to `audit_queries` queries are first run by brute force over all rows as ground truth. This
    determines `probes`, the minimum number of partitions per query needed to reach `recall`, and
    `audited_recall`, the recall measured on those queries.
    """
    router = index.router
    sizes = index.sizes
    dim = len(index.router.weights)
    queries, _ = _deduplicate_vectors(queries, dim)
    audit_sample = bounded_sample(queries, "vec_id", audit_queries, seed=1).toArrow()
    num_probes, audited_recall = _calibrate_probes(index, audit_sample, count, recall)

    def select_probe_partitions(column: pa.Array) -> pa.Array:
        ranking = router.ranking(column)
        preceding_rows = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
        is_probed = (np.arange(len(sizes)) < num_probes) | (preceding_rows <= count)
        return to_list_array(
            sizes_to_offsets(is_probed.sum(axis=1)), ranking[is_probed].astype(np.int32)
        )

    probe_partitions = arrow_udf(select_probe_partitions, "array<int>")("vector")
    routed_queries = queries.withColumn("part", explode(probe_partitions))
    # Split each partition's rows and queries into blocks to limit group size, then pair all blocks.
    num_row_blocks = _lookup_by_partition(sizes // BLOCK_ROWS + 1)
    num_query_blocks = _lookup_by_partition(
        _count_rows_per_partition(routed_queries, len(sizes)) // BLOCK_QUERIES + 1
    )
    tiled_queries = routed_queries.withColumn(
        "row_block", explode(sequence(lit(0), num_row_blocks - 1))
    ).withColumn("query_block", pmod(xxhash64("vec_id"), num_query_blocks))
    tiled_rows = index.rows.withColumn(
        "query_block", explode(sequence(lit(0), num_query_blocks - 1))
    ).withColumn("row_block", pmod(xxhash64("vec_id"), num_row_blocks))
    tile_keys = ["part", "row_block", "query_block"]
    matches = (
        tiled_queries.groupBy(tile_keys)
        .cogroup(tiled_rows.groupBy(tile_keys))
        .applyInArrow(
            lambda left, right: _find_nearest_in_block(left, right, dim, count),
            _MATCH_SCHEMA,
        )
    )
    return _select_top_k(matches, count).select(
        "query_id",
        "rank",
        "vec_id",
        "score",
        lit(num_probes).alias("probes"),
        lit(audited_recall).alias("audited_recall"),
    )


def partition_graph(sample: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """Partition `graph` with a small edge cut, using balanced bisection and label propagation.

    In each iteration, a random half of the nodes may move to the most common partition among
    their neighbours. Moves are accepted in descending order of gain, up to the partition's capacity.
    """
    assignments = np.zeros(len(sample), np.int64)
    _bisect(sample, np.arange(len(sample)), range(parts), assignments)
    nodes = np.repeat(np.arange(len(sample)), graph.shape[1])
    source = np.concatenate([nodes, graph.ravel()])
    target = np.concatenate([graph.ravel(), nodes])
    capacity = math.ceil(_MAX_IMBALANCE * len(sample) / parts)
    rng = np.random.default_rng(0)
    for _ in range(30):
        votes = np.bincount(
            source * parts + assignments[target], minlength=len(sample) * parts
        )
        votes = votes.reshape(-1, parts)
        destination = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(len(sample)), assignments]
        candidates = np.flatnonzero((gain > 0) & (rng.random(len(sample)) < 0.5))
        candidates = candidates[
            np.lexsort((-gain[candidates], destination[candidates]))
        ]
        free_capacity = capacity - np.bincount(assignments, minlength=parts)
        candidates = candidates[
            _position_in_run(destination[candidates])
            < free_capacity[destination[candidates]]
        ]
        assignments[candidates] = destination[candidates]
    return assignments


def _bisect(
    sample: np.ndarray, members: np.ndarray, labels: range, part: np.ndarray
) -> None:
    if len(labels) == 1:
        part[members] = labels[0]
        return
    centred = sample[members] - sample[members].mean(axis=0)
    projection = centred @ centred[0]
    for _ in range(10):
        projection = centred @ (projection @ centred)
        projection /= np.abs(projection).max() or 1
    half = len(labels) // 2
    lower, upper = np.split(
        members[np.argsort(projection)], [len(members) * half // len(labels)]
    )
    _bisect(sample, lower, labels[:half], part)
    _bisect(sample, upper, labels[half:], part)


def _build_knn_graph(sample: np.ndarray) -> np.ndarray:
    """Return the indices of each row's nearest neighbours, including the row itself."""
    k = _GRAPH_DEGREE + 1
    graph = np.empty((len(sample), k), np.int64)
    for chunk in chunks(len(sample), 256):
        graph[chunk] = np.argpartition(sample[chunk] @ sample.T, -k, axis=1)[:, -k:]
    return graph


def _train_router(
    sample: np.ndarray, graph: np.ndarray, part: np.ndarray, parts: int
) -> Router:
    """Train the router by gradient descent with momentum.

    Each row's target is the distribution of its neighbours over the partitions.
    """
    targets = np.zeros((len(sample), parts), np.float32)
    np.add.at(
        targets, (np.arange(len(sample))[:, None], part[graph]), 1 / graph.shape[1]
    )
    mean = sample.mean(axis=0)
    scale = np.linalg.norm(sample - mean, 2) / math.sqrt(len(sample))
    inputs = np.column_stack(
        [(sample - mean) / scale, np.ones(len(sample), np.float32)]
    )
    weights = np.zeros((inputs.shape[1], parts), np.float32)
    velocity = np.zeros_like(weights)
    for _ in range(100):
        logits = inputs @ weights
        probabilities = np.exp(logits - logits.max(axis=1, keepdims=True))
        probabilities /= probabilities.sum(axis=1, keepdims=True)
        velocity = 0.9 * velocity + 2 * inputs.T @ (targets - probabilities) / len(
            sample
        )
        weights += velocity
    return Router(weights[:-1] / scale, weights[-1] - mean @ weights[:-1] / scale)


def _deduplicate_vectors(
    df: DataFrame, dim: int | None = None
) -> tuple[DataFrame, int]:
    validated, dim = validate_vectors(df, dim)
    deduplicated = (
        validated.dropna().groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    return materialize(deduplicated), dim


def _count_rows_per_partition(rows: DataFrame, parts: int) -> np.ndarray:
    counts = dict(rows.groupBy("part").count().collect())
    return np.array([counts.get(partition_id, 0) for partition_id in range(parts)])


def _lookup_by_partition(values: np.ndarray) -> Column:
    return lit(values.tolist())[col("part")].cast("long")


def _calibrate_probes(
    index: PartitionIndex, audit_sample: pa.Table, count: int, recall: float
) -> tuple[int, float]:
    dim = len(index.router.weights)

    def brute_force_search(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest_in_block(
                audit_sample, pa.table(batch), dim, count
            ).to_batches()

    ground_truth = _select_top_k(
        index.rows.mapInArrow(brute_force_search, _MATCH_SCHEMA), count
    ).collect()
    if not ground_truth:
        return 1, 1.0
    partition_ranks = np.argsort(index.router.ranking(audit_sample["vector"]))
    ranks_by_query = dict(zip(audit_sample["vec_id"].to_pylist(), partition_ranks))
    required_probes = np.sort(
        [ranks_by_query[row.query_id][row.part] + 1 for row in ground_truth]
    )
    num_probes = required_probes[max(math.ceil(recall * len(required_probes)), 1) - 1]
    return int(num_probes), float(np.mean(required_probes <= num_probes))


def _find_nearest_in_block(
    queries: pa.Table, rows: pa.Table, dim: int, count: int
) -> pa.Table:
    """Find each query's nearest neighbours within one block.

    Candidates are selected with a matrix product, then reranked by exact cosine similarity.
    """
    query_ids = to_numpy(queries["vec_id"])
    row_ids = to_numpy(rows["vec_id"])
    query_vectors = to_scaled_matrix(queries["vector"], dim)
    row_vectors = to_scaled_matrix(rows["vector"], dim)
    unit_vectors = l2_normalize(row_vectors).T
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for chunk in chunks(len(query_vectors) if len(row_vectors) else 0, 256):
        approx_scores = l2_normalize(query_vectors[chunk]) @ unit_vectors
        not_self = query_ids[chunk, None] != row_ids
        approx_scores[~not_self] = -2
        kth = -min(count, len(row_ids))
        query_idx, row_idx = np.nonzero(
            not_self
            & (approx_scores >= np.partition(approx_scores, kth)[:, [kth]] - 1e-9)
        )
        scores = paired_cosines(query_vectors[chunk], row_vectors, (query_idx, row_idx))
        order = np.lexsort((row_ids[row_idx], -scores, query_idx))
        order = order[_position_in_run(query_idx[order]) < count]
        matches.append((query_idx[order] + chunk.start, row_idx[order], scores[order]))
    query_idx, row_idx, scores = (np.concatenate(column) for column in zip(*matches))
    columns = [
        query_ids[query_idx],
        row_ids[row_idx],
        rows["part"].take(row_idx),
        scores,
    ]
    return pa.table(columns, ["query_id", "vec_id", "part", "score"])


def _position_in_run(values: np.ndarray) -> np.ndarray:
    return concat_ranges(0, np.diff(find_run_offsets(values)))


def _select_top_k(matches: DataFrame, count: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = matches.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= count)
