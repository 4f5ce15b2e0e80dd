"""Product recommendations based on favourite-category and global popularity.

A product's score is the probability that it is the customer's next purchase, modelled as a
mixture of their favourite category and the whole catalogue. Products are ranked by popularity
per category and globally; the `shelf` column identifies the ranking. Rankings are the same for
all customers, so a customer's exact top N is among the first unpurchased products in their two
rankings. This avoids a cross join between customers and the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    explode,
    lit,
    mode,
    nullif,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from shopmart.functions.measures import safe_divide
from shopmart.operators.ranking import (
    find_first_unused_positions,
    get_top_n_per_group,
    with_cumulative_weight,
)
from shopmart.operators.skew import find_hot_keys, salted_join
from shopmart.session import estimate_num_partitions
from shopmart.sources.scratch import materialize

FAVOURITE_SHARE = 0.6
GLOBAL_RANKING_ID = 0
# Number of candidates that a single task ranks in memory.
CANDIDATES_PER_TASK = 500_000
# Products tied on popularity are hashed into this many buckets to avoid skew.
_TIE_BLOCKS = 256


def recommend(purchases: DataFrame, products: DataFrame, count: int) -> DataFrame:
    """Return the top `count` unpurchased catalogue products for each user in `purchases`."""
    purchases = materialize(purchases.select("user_id", "product_id").distinct())
    rankings = materialize(_build_product_rankings(purchases, products))

    # Users who only bought products missing from the catalogue fall back to the global ranking.
    purchased = salted_join(purchases, rankings.drop("score"), "product_id", "left")
    purchased = purchased.fillna(GLOBAL_RANKING_ID, "shelf")
    category = nullif(col("shelf"), lit(GLOBAL_RANKING_ID))
    top_category = mode(category, deterministic=True)
    favourites = purchased.groupBy("user_id").agg(top_category.alias("favourite"))
    purchased = salted_join(
        purchased, favourites, "user_id", "inner", find_hot_keys(purchases, "user_id")
    )
    used_positions = purchased.filter(
        category.isNull() | (category == col("favourite"))
    )

    # The top global positions are hot keys: they are candidates for nearly every user.
    unused_positions = materialize(
        find_first_unused_positions(used_positions, ["user_id", "shelf"], count)
    )
    # These rows compress to under a byte each. Based on size estimates, Spark would broadcast
    # them all and rank them in too few partitions.
    num_partitions = estimate_num_partitions(
        unused_positions.sparkSession, unused_positions.count(), CANDIDATES_PER_TASK
    )
    candidates = (
        salted_join(
            unused_positions, rankings.hint("shuffle_hash"), ["shelf", "place"], "inner"
        )
        .repartition(num_partitions, "user_id")
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"))
    )
    top_products = get_top_n_per_group(
        candidates, ["user_id"], [desc("score"), asc("product_id")], count
    )
    return top_products.select("user_id", "rank", "product_id", "score")


def _build_product_rankings(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's zero-based `place` and `score` in its category and global rankings."""
    buyer_counts = purchases.groupBy("product_id").agg(F.count(lit(1)).alias("buyers"))
    entries = materialize(
        products.join(buyer_counts, "product_id", "left").select(
            "product_id",
            coalesce("buyers", lit(0)).alias("buyers"),
            explode(array(lit(GLOBAL_RANKING_ID), xxhash64("category"))).alias("shelf"),
        )
    )
    bucket = -col("buyers") * _TIE_BLOCKS + pmod(
        xxhash64("product_id"), lit(_TIE_BLOCKS)
    )
    ranked = with_cumulative_weight(
        entries, ["shelf"], bucket, [col("product_id")], lit(1)
    )
    totals = entries.groupBy("shelf").agg(F.sum("buyers").alias("shelf_buyers"))
    total_buyers = (
        entries.filter(col("shelf") == GLOBAL_RANKING_ID).agg(F.sum("buyers")).scalar()
    )
    category_share = when(
        col("shelf") != GLOBAL_RANKING_ID, safe_divide("buyers", "shelf_buyers")
    )
    score = FAVOURITE_SHARE * zeroifnull(category_share)
    score += (1 - FAVOURITE_SHARE) * zeroifnull(safe_divide("buyers", total_buyers))
    return salted_join(
        ranked, totals, "shelf", "inner", find_hot_keys(entries, "shelf")
    ).select(
        "product_id", "shelf", col("weight_before").alias("place"), score.alias("score")
    )
