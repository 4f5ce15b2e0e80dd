"""Transition counts between consecutive rows in ordered groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    spark_partition_id,
    struct,
    when,
)

from shopmart.operators.skew import find_hot_keys, isin_null_safe
from shopmart.sources.scratch import materialize


def count_transitions(
    df: DataFrame, group_col: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Count how often each value is directly followed by each `successor` within its group.

    The successor of a group's last row is null. A pair's count may be split across result rows.
    """
    hot_keys = find_hot_keys(df, group_col)
    successor = lead(value_col).over(Window.partitionBy(group_col).orderBy(*order_by))
    non_hot_df = df.filter(~isin_null_safe(group_col, hot_keys)).withColumn(
        "successor", successor
    )
    counts = non_hot_df.groupBy(value_col, "successor").count()
    if not hot_keys:
        return counts
    return counts.unionByName(
        _count_transitions_by_range(
            df.filter(isin_null_safe(group_col, hot_keys)),
            group_col,
            order_by,
            value_col,
        )
    )


def _count_transitions_by_range(
    df: DataFrame, group_col: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Count transitions within balanced range partitions, then across partition boundaries."""
    sort_keys = [group_col, *order_by]
    # Break ties by source partition ID so that even identical rows spread across ranges.
    partitioned_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*sort_keys, "_origin")
        .withColumn("_range", spark_partition_id())
    )
    range_window = Window.partitionBy("_range").orderBy(*sort_keys)
    is_same_group = lead(group_col).over(range_window) == col(group_col)
    flagged_df = partitioned_df.withColumns(
        {
            "successor": when(is_same_group, lead(value_col).over(range_window)),
            "_opens": lag("_range").over(range_window).isNull(),
            "_closes": lead("_range").over(range_window).isNull(),
        }
    )
    boundary = when(
        col("_opens") | col("_closes"), struct("_range", "_closes", group_col)
    )
    counts = materialize(
        flagged_df.groupBy(value_col, "successor", boundary.alias("_cut")).count()
    )

    # Each range has at most two boundary rows, so this window scales only with the task count.
    boundary_window = Window.partitionBy(col("_cut")[group_col]).orderBy("_cut")
    boundary_successor = when(
        col("_cut._closes"), lead(value_col).over(boundary_window)
    )
    boundary_df = counts.filter(col("_cut").isNotNull())
    resolved_df = boundary_df.withColumn(
        "successor", coalesce("successor", boundary_successor)
    )
    return counts.filter(col("_cut").isNull()).unionByName(resolved_df).drop("_cut")
