"""Connect the members of each group by a pairwise predicate, without materializing all pairs.

Each task compares only pairs it has not yet connected and returns a spanning forest. Large groups
are split into blocks, and a few pivots from the group are replicated to every block. Members
connected to the main pivot are settled and need no further comparison with each other. Only
unsettled members are compared with the other blocks. A large cluster of near-duplicates therefore
takes linear work, with no loss of connectivity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shopmart.llm.arrays import (
    Batches,
    to_numpy,
    segment_ids,
    find_run_offsets,
    union_sets,
    rebatch_by_group,
)
from shopmart.operators.skew import salted_join
from shopmart.sources.scratch import materialize

# Predicate outcomes. LINKED_ELSEWHERE links are not emitted, as another group is sure to find them.
UNLINKED, LINKED_ELSEWHERE, LINKED = 0, 1, 2

# Returns an outcome for each pair of row indices (left[i], right[i]).
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds a PairPredicate from a batch with `group` and `payload` columns and its tile offsets.
TestFactory = Callable[[pa.RecordBatch, np.ndarray], PairPredicate]
# Adds a `payload` column to a DataFrame that has a `node` column.
PayloadJoiner = Callable[[DataFrame], DataFrame]

BLOCK_ROWS = 512
BLOCK_BYTES = 2 << 20
PIVOTS = 8

_TILE_KEY = ["group", "low", "high"]
_FOREST_SCHEMA = "group long, node long, root long, unsettled boolean"


def build_spanning_edges(
    members: DataFrame,
    hot_groups: list[int],
    join_payload: PayloadJoiner,
    prepare: TestFactory,
) -> DataFrame:
    """Return (`node`, `root`) edges spanning the components the predicate defines in each group.

    `members` must have `group`, `node`, `group_rows` (the group's row count) and `group_bytes`
    (the group's payload size).
    """
    num_blocks = greatest(
        col("group_rows") / BLOCK_ROWS, col("group_bytes") / BLOCK_BYTES
    )
    members = members.select(
        "group",
        "node",
        "group_rows",
        least(ceil(num_blocks), "group_rows").alias("blocks"),
    )
    first_pass = materialize(
        _link_tiles(join_payload(_build_pivot_tiles(members)), prepare)
    )
    edges = first_pass.select("node", "root")
    unsettled = first_pass.filter("unsettled").drop("root")
    if not unsettled.isEmpty():
        tiles = _build_unresolved_tiles(
            members.filter("blocks > 1"), unsettled, hot_groups
        )
        edges = edges.union(
            _link_tiles(join_payload(tiles), prepare).select("node", "root")
        )
    return edges.filter("node != root")


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating each split group's pivots to all of its blocks.

    In a split group, `reports` marks the row in a member's primary block, which is the only one
    that can report the member as unsettled.
    """
    is_split = col("blocks") > 1
    primary_block = pmod(xxhash64("node"), col("blocks"))
    is_pivot = is_split & (pmod(xxhash64("node", "group"), col("group_rows")) < PIVOTS)
    target_blocks = when(is_pivot, sequence(lit(0), col("blocks") - 1)).otherwise(
        array(primary_block)
    )
    return members.withColumn("low", explode(target_blocks)).select(
        "node",
        "group",
        "low",
        col("low").alias("high"),
        col("node").alias("side"),
        is_pivot.alias("pivot"),
        (is_split & (col("low") == primary_block)).alias("reports"),
    )


def _build_unresolved_tiles(
    members: DataFrame, unsettled: DataFrame, hot_groups: list[int]
) -> DataFrame:
    """Pair each unsettled block with every block in its group, numbering unsettled blocks first."""
    unsettled_counts = unsettled.groupBy("group").agg(count("*").alias("open_rows"))
    is_settled = col("unsettled").isNull()
    blocks_per_row = col("blocks") / col("group_rows")
    unsettled_blocks = ceil(col("open_rows") * blocks_per_row)
    settled_blocks = ceil((col("group_rows") - col("open_rows")) * blocks_per_row)
    block = when(
        is_settled, unsettled_blocks + pmod(xxhash64("node"), settled_blocks)
    ).otherwise(pmod(xxhash64("node"), unsettled_blocks))
    blocks_to_compare = unsettled_blocks + when(is_settled, 0).otherwise(settled_blocks)
    return (
        salted_join(members, unsettled_counts, "group", "inner", hot_groups)
        .join(unsettled, ["group", "node"], "left")
        .withColumn("partner", explode(sequence(lit(0), blocks_to_compare - 1)))
        .select(
            "node",
            "group",
            least(block, "partner").alias("low"),
            greatest(block, "partner").alias("high"),
            when(block == col("partner"), col("node")).otherwise(block).alias("side"),
            lit(False).alias("pivot"),
            lit(False).alias("reports"),
        )
    )


def _link_tiles(tiles: DataFrame, prepare: TestFactory) -> DataFrame:
    return (
        tiles.repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(partial(_build_tile_forests, prepare=prepare), _FOREST_SCHEMA)
    )


def _build_tile_forests(
    batches: Batches, prepare: TestFactory
) -> Iterator[pa.RecordBatch]:
    """Build a spanning forest per tile, comparing only unconnected rows that differ in `side`."""
    for batch in rebatch_by_group(batches, _TILE_KEY, 2 * BLOCK_BYTES):
        tile_offsets = find_run_offsets(
            *[to_numpy(batch[column]) for column in _TILE_KEY]
        )
        tile_ids = segment_ids(np.diff(tile_offsets))
        side = to_numpy(batch["side"])
        node = to_numpy(batch["node"])
        predicate = prepare(batch, tile_offsets)
        root = np.arange(len(batch))
        output_root = np.arange(len(batch))
        for left, right in _iter_tile_pairs(tile_ids):
            is_candidate = (root[left] != root[right]) & (side[left] != side[right])
            left = left[is_candidate]
            right = right[is_candidate]
            outcome = predicate(left, right)
            root = union_sets(
                root, left[outcome != UNLINKED], right[outcome != UNLINKED]
            )
            output_root = union_sets(
                output_root, left[outcome == LINKED], right[outcome == LINKED]
            )

        main_pivots = _select_main_pivots(
            tile_ids, node, np.flatnonzero(to_numpy(batch["pivot"])), predicate
        )[tile_ids]
        unsettled = to_numpy(batch["reports"]) & (
            (main_pivots < 0) | (root != root[main_pivots])
        )
        root_nodes = node[output_root]
        forest = {
            "group": batch["group"],
            "node": node,
            "root": root_nodes,
            "unsettled": unsettled,
        }
        yield pa.record_batch(forest).filter(unsettled | (node != root_nodes))


def _iter_tile_pairs(tile_ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all row index pairs within each tile: adjacent rows first, then two apart, and so on."""
    tile_end = np.searchsorted(tile_ids, tile_ids, "right")
    left, distance = np.arange(len(tile_ids)), 1
    while len(left := left[left + distance < tile_end[left]]):
        yield left, left + distance
        distance += 1


def _select_main_pivots(
    tile_ids: np.ndarray, node: np.ndarray, pivots: np.ndarray, predicate: PairPredicate
) -> np.ndarray:
    """For each tile, return the row index of the pivot with the most links to other pivots.

    Tiles without pivots get -1. Ties go to the smallest node id, so all tiles in a group select
    the same pivot.
    """
    link_counts = np.zeros(len(pivots), np.int64)
    for left, right in _iter_tile_pairs(tile_ids[pivots]):
        is_linked = predicate(pivots[left], pivots[right]) != UNLINKED
        link_counts[left] += is_linked
        link_counts[right] += is_linked
    ranked_pivots = pivots[np.lexsort((node[pivots], -link_counts, tile_ids[pivots]))]
    top_pivots = ranked_pivots[find_run_offsets(tile_ids[ranked_pivots])[:-1]]
    main_pivots = np.full(tile_ids[-1] + 1, -1)
    main_pivots[tile_ids[top_pivots]] = top_pivots
    return main_pivots
