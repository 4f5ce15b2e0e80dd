"""Top-k lists, ranks and quantiles without sorting a whole table in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    percentile_approx,
    posexplode,
    rint,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from shopmart.operators.skew import adaptive_skew_join

_VALUES_PER_BLOCK = 1 << 16


def get_top_n(df: DataFrame, n: int, *order_by: Column) -> DataFrame:
    """Return the first `n` rows in the given order, with a 1-based `rank`.

    Each task keeps only its local top rows, so the window processes at most `n` rows.
    """
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int = 1
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `rank`.

    For limits of up to 1000, Spark applies the limit before the shuffle, so each task shuffles
    at most `n` rows per group, even for a skewed group.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def find_first_unused_positions(
    used_df: DataFrame, group_cols: Sequence[str], n: int
) -> DataFrame:
    """Return the `n` smallest non-negative integers missing from each group's `place` column.

    Used positions are packed into 64-bit bitmap words. Only those words, the few after each and
    the first few can contain a result, so no task has to collect all of a group's positions.
    """
    empty_words = [f"{i}L, 0L, place div 64 + {i + 1}, 0L" for i in range(-(-n // 64))]
    stack_args = ", ".join(
        ["place div 64, shiftleft(1L, int(place % 64))", *empty_words]
    )
    stack_expr = f"stack({1 + 2 * len(empty_words)}, {stack_args})"
    non_full_words = (
        used_df.selectExpr(*group_cols, f"{stack_expr} as (word, bits)")
        .groupBy(*group_cols, "word")
        .agg(bit_or("bits").alias("bits"))
        .filter("word is not null and bits != -1")
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("word")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    num_needed = n - zeroifnull(F.sum(64 - bit_count("bits")).over(preceding_window))
    candidate_bits = "sequence(0, least(wanted + bit_count(bits), 64) - 1)"
    unset_bits = expr(
        f"slice(filter({candidate_bits}, bit -> bit_get(bits, bit) = 0), 1, wanted)"
    )
    return (
        get_top_n_per_group(non_full_words, group_cols, [col("word")], n)
        .withColumn("wanted", num_needed.cast("int"))
        .filter("wanted > 0")
        .withColumn("bit", explode(unset_bits))
        .selectExpr(*group_cols, "word * 64 + bit as place")
    )


def with_cumulative_weight(
    df: DataFrame,
    group_cols: Sequence[str],
    block: Column,
    order_by: Sequence[Column],
    weight: Column,
) -> DataFrame:
    """Add each group's exclusive running total, `weight_before`, and its total, `group_weight`.

    Rows are ordered by `block`, then `order_by`. Blocks are summed in parallel and only their
    totals are combined per group, so choose blocks of bounded size and number.
    """
    blocked_df = df.withColumns({"_block": block, "_weight": weight})
    keys = [*group_cols, "_block"]
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        blocked_df.groupBy(*keys)
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *keys,
            F.sum("_weight")
            .over(group_window.orderBy("_block").rowsBetween(*preceding_frame))
            .alias("_offset"),
            F.sum("_weight").over(group_window).alias("group_weight"),
        )
    )
    block_cumsum = F.sum("_weight").over(
        Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(*preceding_frame)
    )
    weight_before = coalesce("_inside", lit(0)) + coalesce("_offset", lit(0))
    return adaptive_skew_join(
        blocked_df.withColumn("_inside", block_cumsum), offsets, keys, "inner"
    ).select(*df.columns, weight_before.alias("weight_before"), "group_weight")


def with_quantile_scores(
    df: DataFrame, metrics: dict[str, Column], num_buckets: int
) -> DataFrame:
    """Add a score from 1 to `num_buckets` for each integer-valued metric; higher is better.

    A score is 1 + floor(num_buckets * w / n), where w of the n rows are strictly lower, so ties
    get the same score. Exact thresholds are computed from a histogram and attached with a scalar
    subquery, so the input rows are neither sorted nor shuffled.
    """
    axis, value = col("axis"), col("value")
    values = array(*[metric.cast("double") for metric in metrics.values()])
    unpivoted_df = df.select(posexplode(values).alias("axis", "value"))
    histogram = unpivoted_df.groupBy(axis, value).count()
    block = rint(value / _VALUES_PER_BLOCK)
    cumulative_df = with_cumulative_weight(
        histogram, ["axis"], block, [value], col("count")
    )

    def compute_threshold(metric_index: int, bucket: int) -> Column:
        reaches_quantile = num_buckets * col("weight_before") >= bucket * col(
            "group_weight"
        )
        return F.min(when((axis == metric_index) & reaches_quantile, value))

    thresholds = [
        array(*[compute_threshold(i, j) for j in range(1, num_buckets)])
        for i in range(len(metrics))
    ]
    scored_df = df.withColumn("_cuts", cumulative_df.agg(array(*thresholds)).scalar())
    for i, (name, metric) in enumerate(metrics.items()):
        thresholds_met = [
            (metric >= col("_cuts")[i][j]).eqNullSafe(True)
            for j in range(num_buckets - 1)
        ]
        scored_df = scored_df.withColumn(
            name, 1 + sum(is_met.cast("int") for is_met in thresholds_met)
        )
    return scored_df.drop("_cuts")


def approx_weighted_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
    num_points: int,
) -> DataFrame:
    """Return each group's `total_weight` and the named weighted `quantiles` of `value_col`.

    Spark's mergeable quantile sketch does not support weights. Each row is therefore added to one
    sketch per set bit of its integer weight, and each sketch is reduced to `num_points` evenly
    spaced quantiles. The rank error is at most the total weight divided by `num_points`.
    """
    bit_positions = explode(sequence(lit(0), length(F.bin(weight_col)) - 1))
    midpoints = expr(
        f"array({', '.join(f'{(i + 0.5) / num_points}D' for i in range(num_points))})"
    )
    sketches = (
        df.withColumn("digit", bit_positions)
        .filter(bit_get(weight_col, "digit") == 1)
        .groupBy(group_col, "digit")
        .agg(
            expr("shiftleft(count(*), digit) as mass"),
            percentile_approx(value_col, midpoints, 2 * num_points).alias("values"),
        )
    )
    group_window = Window.partitionBy(group_col)
    cumulative_df = sketches.select(
        group_col, "mass", explode("values").alias("point")
    ).withColumn(
        "share",
        F.sum("mass").over(group_window.orderBy("point"))
        / F.sum("mass").over(group_window),
    )
    return cumulative_df.groupBy(group_col).agg(
        expr(f"sum(mass) div {num_points} as total_weight"),
        *[
            expr(f"min(if(share >= {q}, point, null)) as {name}")
            for name, q in quantiles.items()
        ],
    )
