"""Exact co-occurrence counts for item pairs that share at least two baskets of any size.

Enumerating a basket's pairs is quadratic in its size, so only small baskets are enumerated.
Large baskets go into an inverted index from item to baskets, and the large baskets containing
a pair are found by intersecting its two basket lists. Any other pair that occurs at least twice
must lie in the intersection of two large baskets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from shopmart.operators.combine import union_all
from shopmart.operators.skew import adaptive_skew_join
from shopmart.sources.scratch import materialize

MAX_SMALL_BASKET_SIZE = 256


def find_frequent_pairs(
    basket_items: DataFrame, small_basket_limit: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Find the item pairs a < b that co-occur in at least two baskets, from (basket, item) rows.

    Returns `a`, `b`, the pair's support count (`baskets`), each item's support count (`baskets_a`,
    `baskets_b`) and `lift`, the ratio of observed co-occurrence to that of independent items.
    """
    basket_items = materialize(basket_items.toDF("basket", "item").distinct())
    sizes = basket_items.groupBy("basket").agg(F.count(lit(1)).alias("size"))
    # Safe to collect: n input rows yield at most sqrt(2 * n) distinct basket sizes.
    histogram = sizes.groupBy("size").count().collect()
    limit = max(small_basket_limit, _compute_h_index(histogram))

    if any(row["size"] > limit for row in histogram):
        large_sizes = materialize(sizes.filter(col("size") > limit))
        small_baskets = adaptive_skew_join(
            basket_items, large_sizes, "basket", "left_anti"
        )
        large_baskets = adaptive_skew_join(
            basket_items, large_sizes, "basket", "left_semi"
        )
        counts = _add_large_basket_counts(
            _count_small_basket_pairs(small_baskets), large_baskets, large_sizes, limit
        )
    else:
        counts = _count_small_basket_pairs(basket_items)

    pairs = counts.filter("baskets >= 2")
    support = basket_items.groupBy("item").count()
    for side in "ab":
        pairs = adaptive_skew_join(
            pairs, support.toDF(side, f"baskets_{side}"), side, "inner"
        )
    num_baskets = float(sum(row["count"] for row in histogram))
    lift = (
        col("baskets")
        * num_baskets
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return pairs.select(
        "a", "b", "baskets", "baskets_a", "baskets_b", lift.alias("lift")
    )


def _compute_h_index(histogram: Sequence[Row]) -> int:
    """Return the largest h such that h baskets each contain at least h items.

    With h as the size limit, neither a small basket nor an item's list of large baskets exceeds h.
    """
    h_index = num_baskets = 0
    for size, count in sorted(histogram, reverse=True):
        num_baskets += count
        h_index = max(h_index, min(size, num_baskets))
    return h_index


def _explode_ordered_pairs(
    df: DataFrame, array_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Explode the sorted, bounded `array_col` into pairs of distinct elements, smaller first."""
    exploded = df.select("*", posexplode(array_col).alias("_place", first_col))
    remaining = F.slice(array_col, col("_place") + 2, F.size(array_col))
    return exploded.withColumn(second_col, explode(remaining)).drop(array_col, "_place")


def _collect_sorted_list(column: str) -> Column:
    return sort_array(collect_list(column))


def _count_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Count pairs by collecting each basket into an array, which the size limit makes safe."""
    baskets = basket_items.groupBy("basket").agg(
        _collect_sorted_list("item").alias("items")
    )
    pairs = _explode_ordered_pairs(baskets.select("items"), "items", "a", "b")
    return pairs.groupBy("a", "b").agg(F.count(lit(1)).alias("baskets"))


def _add_large_basket_counts(
    counts: DataFrame, large_baskets: DataFrame, sizes: DataFrame, block_size: int
) -> DataFrame:
    """Add the co-occurrences in `large_baskets` to the pair `counts` from small baskets.

    The `holders` column lists each item's large baskets; its length is bounded by the size limit.
    """
    inverted_index = materialize(
        large_baskets.groupBy("item").agg(
            _collect_sorted_list("basket").alias("holders")
        )
    )
    candidates = _generate_candidate_pairs(
        inverted_index, sizes, block_size
    ).withColumn("baskets", lit(0))
    pairs = (
        union_all([counts, candidates])
        .groupBy("a", "b")
        .agg(F.sum("baskets").alias("small"))
    )
    for side in "ab":
        pairs = adaptive_skew_join(
            pairs, inverted_index.toDF(side, f"holders_{side}"), side
        )
    large_basket_count = coalesce(
        array_size(array_intersect("holders_a", "holders_b")), lit(0)
    )
    return pairs.select("a", "b", (col("small") + large_basket_count).alias("baskets"))


def _generate_candidate_pairs(
    inverted_index: DataFrame, sizes: DataFrame, block_size: int
) -> DataFrame:
    """Return a superset of the pairs shared by two large baskets, possibly with duplicates."""
    overlap_key = ["basket", "other"]
    shared_items = _explode_ordered_pairs(inverted_index, "holders", *overlap_key)

    # A basket with many large overlaps would generate the same pairs repeatedly, so merge
    # its overlaps into one group whenever that is cheaper.
    overlap_sizes = shared_items.groupBy(*overlap_key).count()
    costs = overlap_sizes.groupBy("basket").agg(F.sum(F.pow("count", 2)).alias("work"))
    merge_flags = costs.join(sizes, "basket").selectExpr(
        "basket", "work > pow(size, 2) as as_one"
    )
    other = when(col("as_one"), col("basket")).otherwise(col("other"))
    shared_items = adaptive_skew_join(shared_items, merge_flags, "basket").select(
        "basket", other.alias("other"), "item"
    )
    shared_items = materialize(shared_items.distinct())

    # Salt the self-join with a block id to spread large overlaps across many join keys.
    block_counts = shared_items.groupBy(*overlap_key).agg(
        ceil(F.count(lit(1)) / block_size).alias("blocks")
    )
    shared_items = adaptive_skew_join(shared_items, block_counts, overlap_key, "inner")
    block_id = pmod(xxhash64("item"), col("blocks"))
    all_block_ids = explode(sequence(lit(0), col("blocks") - 1))
    left = shared_items.select(
        *overlap_key, col("item").alias("a"), block_id.alias("block")
    )
    right = shared_items.select(
        *overlap_key, col("item").alias("b"), all_block_ids.alias("block")
    )
    return left.join(right, [*overlap_key, "block"]).filter("a < b").select("a", "b")
