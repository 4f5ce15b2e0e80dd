"""Joins and group aggregates that stay parallel under data skew.

Hot keys, which would overload a task, are detected by sampling. Only they use the more expensive
plan, so unskewed data gets the standard one. Sampling affects the plan but never the result:
both plans are exact.

Adaptive query execution (AQE) alone is not enough. It cannot split a window or a join to an
aggregate, and it measures compressed bytes, which can hide even a billion copies of one row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    grouping,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from shopmart.session import get_shuffle_partitions

# A single-column or composite key. Hot values of a composite key are represented by their hash.
Key = str | Sequence[str]

# A single task can handle this many rows for one key.
MIN_HOT_ROWS = 50_000
# Expected number of sampled rows for a key with MIN_HOT_ROWS rows.
SAMPLE_HITS = 50

_PARTITION_COUNT_UPPER_BOUND = 1 << 24


def find_hot_keys(rows: DataFrame, key: Key) -> list:
    """Return the values of `key`, including null, that would each fill half a shuffle partition.

    Values are sorted by descending frequency and always number fewer than twice the partition
    count. This triggers a Spark job, so call it on the base table rather than a downstream join.
    """
    max_keys = 2 * get_shuffle_partitions(rows.sparkSession)
    sample_fraction = min(SAMPLE_HITS / MIN_HOT_ROWS, 1.0)
    top_counts = (
        rows.sample(fraction=sample_fraction, seed=0)
        .select(_key_expr(key).alias("value"))
        .rollup("value")
        .agg(grouping("value").alias("is_total"), count(lit(1)).alias("hits"))
        .filter(col("hits") >= sample_fraction * MIN_HOT_ROWS)
        .orderBy(desc("is_total"), desc("hits"))
        .take(max_keys)
    )
    return [
        row.value for row in top_counts[1:] if row.hits * max_keys > top_counts[0].hits
    ]


def isin_null_safe(key: Key, values: Sequence) -> Column:
    """Return whether `key` is in `values`, using null-safe equality."""
    key_expr = _key_expr(key)
    matches = key_expr.isin([value for value in values if value is not None])
    return (
        key_expr.isNull() | matches
        if None in values
        else key_expr.isNotNull() & matches
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    key: Key,
    how: str,
    hot_keys: Sequence | None = None,
    hot_in_other: Sequence = (),
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys to spread them across tasks.

    Hot-key rows are salted by their source partition ID, which is stable across task retries, and
    matching rows on the opposite side are replicated for every salt. Pass `hot_keys` if the hot
    keys of `rows` are already known. Inner and left joins also accept those of `other` in
    `hot_in_other`. Filter before joining: Spark does not push predicates down past the salt.
    """
    if hot_in_other and how not in ("inner", "left"):
        raise ValueError(f"a {how} join cannot spread the keys of its other side")
    hot_keys = find_hot_keys(rows, key) if hot_keys is None else hot_keys
    hot_keys = [value for value in hot_keys if value not in hot_in_other]
    if not hot_keys and not hot_in_other:
        return rows.join(other, _key_columns(key), how)
    salted_other = _add_salt(other, key, spread=hot_in_other, repeated=hot_keys)
    joined_df = _add_salt(rows, key, spread=hot_keys, repeated=hot_in_other).join(
        salted_other.withColumn("_found", lit(True)), [*_key_columns(key), "_salt"], how
    )
    if how == "left":
        # Drop unmatched replicas: a replicated row has matches, but not necessarily for every salt.
        joined_df = joined_df.filter(col("_found") | ~_isin_non_null(key, hot_in_other))
    return joined_df.drop("_salt", "_found")


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    aggregates: Mapping[str, Column],
    hot_keys: Sequence | None = None,
) -> DataFrame:
    """Add group aggregates to each row, equivalent to a window partitioned by `key`.

    Non-hot keys use a window. Each hot key is aggregated in parallel and its single result row is
    broadcast-joined back, so its input rows are never shuffled.
    """
    hot_keys = find_hot_keys(rows, key) if hot_keys is None else hot_keys
    window_exprs = {
        name: agg.over(Window.partitionBy(key)) for name, agg in aggregates.items()
    }
    if not hot_keys:
        return rows.withColumns(window_exprs)
    is_hot = isin_null_safe(key, hot_keys)
    hot_df = rows.filter(is_hot)
    hot_aggregates = hot_df.groupBy(col(key).alias("_key")).agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )
    # Plain equality lets Spark eliminate the join if its columns are unused.
    join_condition = expr(f"{key} {'<=>' if None in hot_keys else '='} _key")
    joined_df = hot_df.join(broadcast(hot_aggregates), join_condition, "left")
    return (
        rows.filter(~is_hot)
        .withColumns(window_exprs)
        .unionByName(joined_df.drop("_key"))
    )


def adaptive_skew_join(
    rows: DataFrame, aggregated_df: DataFrame, key: Key, how: str = "left"
) -> DataFrame:
    """Join to an aggregate in a way that lets AQE split the hot keys of `rows`.

    Use this when `rows` is too expensive to sample up front. Spark splits a key only if both sides
    come directly from a shuffle, and an aggregate already partitioned by the key is not reshuffled.
    Coalescing to more partitions than exist only hides that partitioning from the planner.
    """
    return rows.join(
        aggregated_df.coalesce(_PARTITION_COUNT_UPPER_BOUND), _key_columns(key), how
    )


def _add_salt(
    rows: DataFrame, key: Key, spread: Sequence, repeated: Sequence
) -> DataFrame:
    partitions = get_shuffle_partitions(rows.sparkSession)
    salt = (
        spark_partition_id() % _salt_count(key, spread, partitions)
        if spread
        else lit(0)
    )
    salted_df = rows.withColumn("_salt", salt)
    if not repeated:
        return salted_df
    max_salt = _salt_count(key, repeated, partitions) - 1
    last_salt = when(_isin_non_null(key, repeated), max_salt).otherwise(col("_salt"))
    return salted_df.withColumn("_salt", explode(sequence("_salt", last_salt)))


def _salt_count(key: Key, values: Sequence, partitions: int) -> Column:
    """Return the number of salt buckets for each key, based on its frequency rank.

    The nth most frequent key holds at most 1/n of the rows and gets about 2/n of the partitions,
    so replication on the opposite side grows sublinearly with the number of hot keys.
    """
    tier_ends = [2 << tier for tier in range((len(values) - 1).bit_length() or 1)]
    salt_counts = [
        when(isin_null_safe(key, values[start:end]), max(2 * partitions // end, 2))
        for start, end in pairwise([0, *tier_ends])
    ]
    return coalesce(*salt_counts, lit(1))


def _isin_non_null(key: Key, values: Sequence) -> Column:
    """Like `isin_null_safe`, but a null in any key column never matches, as in an equi-join."""
    matches = isin_null_safe(key, values)
    for column in _key_columns(key):
        matches &= col(column).isNotNull()
    return matches


def _key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _key_expr(key: Key) -> Column:
    return col(key) if isinstance(key, str) else xxhash64(*key)
