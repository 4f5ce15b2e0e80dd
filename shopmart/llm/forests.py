"""Merge per-task spanning forests into connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopmart.llm.arrays import Batches, to_numpy, union_sets
from shopmart.operators.components import find_connected_components
from shopmart.sources.scratch import materialized

EDGES_PER_TASK = 1_000_000


def merge_forests(edges: DataFrame) -> DataFrame:
    """Map each `node` in the (`node`, `root`) edges to its component's smallest node, as `root`.

    The forests overlap heavily, so merging them within each task first, like a map-side combiner,
    saves most of the distributed algorithm's iterations. Root nodes get no row of their own.
    """
    with materialized(edges) as stored_edges:
        num_tasks = stored_edges.count() // EDGES_PER_TASK + 1
        return find_connected_components(
            stored_edges.coalesce(num_tasks).mapInArrow(
                _merge_partition_edges, "node long, root long"
            )
        )


def _merge_partition_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_TASK:
            yield _to_star_edges(buffer)
            buffer = []
    if buffer:
        yield _to_star_edges(buffer)


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [to_numpy(column) for column in pa.concat_batches(batches).columns]
    )
    nodes, indices = np.unique(endpoints, return_inverse=True)
    root = union_sets(np.arange(len(nodes)), *np.split(indices, 2))
    return pa.record_batch({"node": nodes, "root": nodes[root]})
